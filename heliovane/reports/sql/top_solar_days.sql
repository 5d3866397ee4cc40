SELECT source_stream,
       (row_number() OVER (PARTITION BY source_stream ORDER BY mean_solar DESC, obs_date))::INT AS day_rank,
       obs_date, mean_solar, mean_wind
FROM {{daily}}
WHERE mean_solar IS NOT NULL
QUALIFY day_rank <= 3
