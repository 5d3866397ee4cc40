(SELECT {{observation_columns}}, {{calendar_columns}}, {{score_columns}} FROM readings)
