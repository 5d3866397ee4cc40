SELECT source_stream, obs_date, mean_wind FROM {{daily}}
