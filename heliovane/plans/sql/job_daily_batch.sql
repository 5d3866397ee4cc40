SELECT {{observation_columns}}, {{calendar_columns}}, {{score_columns}} FROM {{refined_history}}
