SELECT * EXCLUDE (landed_at) REPLACE (nullif(source_stream, '') AS source_stream)
FROM ({{gold}} UNION ALL BY NAME {{stream_gold}})
