SELECT source_stream, dt, wind_speed, wind_potential FROM {{gold}}
