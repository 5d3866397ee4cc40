SELECT source_stream, object_key, history_key FROM {{site_files}}
