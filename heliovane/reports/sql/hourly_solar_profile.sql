SELECT source_stream, obs_hour, {{mean_solar}} AS mean_solar
FROM {{gold}}
WHERE obs_hour BETWEEN 7 AND 18
GROUP BY source_stream, obs_hour
