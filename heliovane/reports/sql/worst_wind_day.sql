SELECT source_stream, obs_date, mean_solar, mean_wind
FROM {{daily}}
WHERE mean_wind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY mean_wind, obs_date) = 1
