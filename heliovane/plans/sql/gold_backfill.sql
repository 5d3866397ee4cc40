WITH periods AS (
    SELECT source_stream, min(dt) AS first_dt, max(dt) AS last_dt FROM readings GROUP BY ALL
), added AS (
    SELECT DISTINCT * EXCLUDE (landed_at), true AS is_added
    FROM {{stream_gold}} JOIN periods USING (source_stream) ANTI JOIN readings USING (source_stream, dt)
    WHERE dt BETWEEN first_dt AND last_dt
)
SELECT source_stream, obs_date, count(*) - count(is_added) AS n_before, count(is_added) AS n_added,
       {{mean_solar}} AS mean_solar, {{mean_wind}} AS mean_wind
FROM ({{gold}} UNION ALL BY NAME FROM added)
GROUP BY source_stream, obs_date
HAVING n_added > 0
