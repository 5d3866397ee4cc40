(SELECT {{observation_columns}}, {{calendar_columns}}, {{score_columns}}, landed_at FROM stream_readings)
