WITH zoned AS (
    SELECT readings.*, coalesce(z.name, 'UTC') AS time_zone,
           timezone(coalesce(z.name, 'UTC'), to_timestamp(dt)) AS wall_clock
    FROM readings LEFT JOIN sites USING (source_stream) LEFT JOIN pg_timezone_names() z ON z.name = sites.time_zone
)
SELECT {{observation_columns}}, time_zone,
       strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS timestamp_str, wall_clock::DATE AS obs_date,
       hour(wall_clock)::INT AS obs_hour, month(wall_clock)::INT AS obs_month, {{score_columns}}
FROM zoned
