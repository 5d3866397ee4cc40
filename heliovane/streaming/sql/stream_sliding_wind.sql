SELECT source_stream, (dt // 1800 - back) * 1800 AS window_start, count(*) AS n_readings,
       {{mean_wind}} AS mean_wind, min(wind_potential) AS min_wind, max(wind_potential) AS max_wind
FROM (SELECT *, unnest(range(6)) AS back FROM {{stream_gold}})
WHERE dt IS NOT NULL AND source_stream IS NOT NULL AND wind_speed IS NOT NULL
GROUP BY ALL
