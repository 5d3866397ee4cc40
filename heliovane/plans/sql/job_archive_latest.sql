SELECT source_stream, object_key, history_key, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM {{site_files}}
QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY last_modified DESC, object_key) = 1
