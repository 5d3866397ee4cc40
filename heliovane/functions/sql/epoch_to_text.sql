SELECT source_stream, dt, timestamp_str FROM {{gold}}
