SELECT {{observation_columns}}, CASE WHEN landed_at IS NULL THEN 'batch' ELSE 'stream' END AS origin
FROM (FROM readings UNION ALL BY NAME FROM stream_readings)
WHERE dt IS NOT NULL AND source_stream <> ''
QUALIFY row_number() OVER (
    PARTITION BY source_stream, dt ORDER BY landed_at DESC NULLS LAST, {{greatest_values_first}}
) = 1
