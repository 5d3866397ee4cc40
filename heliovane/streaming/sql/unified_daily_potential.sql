SELECT source_stream, obs_date, count(*) - count(landed_at) AS n_batch, count(landed_at) AS n_stream,
       {{mean_solar}} AS mean_solar, {{mean_wind}} AS mean_wind
FROM ({{gold}} UNION ALL BY NAME {{stream_gold}})
WHERE dt IS NOT NULL AND source_stream IS NOT NULL
GROUP BY source_stream, obs_date
