SELECT source_stream, dt, obs_month FROM {{gold}}
