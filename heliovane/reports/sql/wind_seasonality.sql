WITH scores AS (
    SELECT * FROM {{gold}} WHERE dt IS NOT NULL AND wind_speed IS NOT NULL
), site_means AS (
    SELECT source_stream, {{mean_wind}} AS site_mean FROM scores GROUP BY source_stream
)
SELECT source_stream, obs_month, obs_hour, count(*) AS n_scores, {{mean_wind}} AS mean_wind,
       mean_wind / nullif(site_mean, 0) AS wind_index
FROM scores JOIN site_means USING (source_stream)
GROUP BY source_stream, obs_month, obs_hour, site_mean
