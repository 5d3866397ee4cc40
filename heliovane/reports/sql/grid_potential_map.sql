SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, count(*) AS n_readings,
       count(DISTINCT source_stream) AS n_sites, {{mean_solar}} AS mean_solar, {{mean_wind}} AS mean_wind
FROM ({{gold}} UNION ALL BY NAME {{stream_gold}})
WHERE dt IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
