SELECT source_stream, obs_date,
       avg(mean_solar) OVER last_7 AS solar_7d, avg(mean_wind) OVER last_7 AS wind_7d,
       avg(mean_solar) OVER last_30 AS solar_30d, avg(mean_wind) OVER last_30 AS wind_30d
FROM {{daily}}
WINDOW last_7 AS (PARTITION BY source_stream ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY source_stream ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)
