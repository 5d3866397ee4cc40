SELECT {{observation_columns}} FROM stream_readings
