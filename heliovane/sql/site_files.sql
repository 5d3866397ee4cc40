(
SELECT source_stream, object_key, last_modified, content, split_part(object_key, '/', -1) AS name,
       'raw/history/' || source_stream || '/20250315T060000Z_' || name AS history_key
FROM sites JOIN landing_objects ON starts_with(object_key, 'raw/landing/' || source_stream || '/')
WHERE NOT ends_with(object_key, '/')
)
