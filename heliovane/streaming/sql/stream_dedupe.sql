SELECT DISTINCT {{observation_columns}} FROM stream_readings WHERE dt IS NOT NULL AND source_stream IS NOT NULL
