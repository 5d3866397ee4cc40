SELECT {{observation_columns}}, {{calendar_columns}} FROM stream_readings
