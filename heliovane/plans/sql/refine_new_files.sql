SELECT {{observation_columns}}, file_name FROM {{refined_history}}
