SELECT source_stream, floor(clouds / 10)::INT AS cloud_band, count(*) AS n_readings, {{mean_solar}} AS mean_solar
FROM {{gold}}
WHERE obs_hour BETWEEN 7 AND 18 AND solar_potential IS NOT NULL
GROUP BY ALL
