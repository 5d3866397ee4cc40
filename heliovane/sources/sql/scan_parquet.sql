SELECT {{observation_columns}} FROM readings
