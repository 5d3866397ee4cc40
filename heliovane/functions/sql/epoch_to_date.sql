SELECT source_stream, dt, obs_date FROM {{gold}}
