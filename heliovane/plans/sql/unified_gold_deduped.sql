SELECT * EXCLUDE (landed_at), CASE WHEN landed_at IS NULL THEN 'batch' ELSE 'stream' END AS origin
FROM ({{gold}} UNION ALL BY NAME {{stream_gold}})
WHERE dt IS NOT NULL AND source_stream <> ''
QUALIFY row_number() OVER (PARTITION BY source_stream, dt ORDER BY origin, {{greatest_values_first}}) = 1
