SELECT source_stream, dt, obs_hour, temp, clouds, solar_potential FROM {{gold}}
