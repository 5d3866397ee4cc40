SELECT * FROM {{gold}} WHERE source_stream = 'weather_altobrisal'
