SELECT source_stream, object_key, epoch_us(last_modified) // 1000000 AS modified_epoch,
       octet_length(content) AS size_bytes
FROM {{site_files}}
