SELECT source_stream, object_key
FROM {{site_files}}
QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY last_modified DESC, object_key) = 1
