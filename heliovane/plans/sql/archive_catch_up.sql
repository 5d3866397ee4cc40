SELECT source_stream, object_key, history_key, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM {{site_files}}
ANTI JOIN (SELECT source_stream, regexp_extract(file_name, '_(.*)', 1) AS name FROM history_lines)
  USING (source_stream, name)
WHERE octet_length(content) > 0 AND ends_with(object_key, '.jsonl.gz')
QUALIFY row_number() OVER (PARTITION BY source_stream, name ORDER BY last_modified DESC, object_key) = 1
