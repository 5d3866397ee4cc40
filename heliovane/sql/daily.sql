(
SELECT source_stream, obs_date, count(*) AS n_readings, {{mean_solar}} AS mean_solar, {{mean_wind}} AS mean_wind
FROM {{gold}}
WHERE dt IS NOT NULL
GROUP BY source_stream, obs_date
)
