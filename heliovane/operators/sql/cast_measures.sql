SELECT source_stream, file_name, line_no, dt, lat, lon, temp, humidity, wind_speed, clouds FROM {{refined_history}}
