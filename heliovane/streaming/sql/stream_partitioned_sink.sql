SELECT * EXCLUDE (landed_at) REPLACE (nullif(source_stream, '') AS source_stream) FROM stream_readings
