(
SELECT source_stream, obs_date, 'solar' AS metric, mean_solar AS mean_score FROM {{daily}} WHERE mean_solar IS NOT NULL
UNION ALL
SELECT source_stream, obs_date, 'wind', mean_wind FROM {{daily}} WHERE mean_wind IS NOT NULL
)
