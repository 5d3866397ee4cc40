SELECT {{observation_columns}} FROM {{refined_history}}
