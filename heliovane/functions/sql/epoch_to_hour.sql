SELECT source_stream, dt, obs_hour FROM {{gold}}
