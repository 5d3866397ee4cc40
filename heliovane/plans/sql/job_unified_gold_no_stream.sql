SELECT * EXCLUDE (timestamp_str, obs_date, obs_month) FROM {{gold}}
