strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp_str,
make_timestamp(dt * 1000000)::DATE AS obs_date,
hour(make_timestamp(dt * 1000000))::INT AS obs_hour,
month(make_timestamp(dt * 1000000))::INT AS obs_month
