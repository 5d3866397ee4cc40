WITH held AS (
    SELECT source_stream, dt, max(wind_speed) * pow(10, 1 / 7) AS speed, (dt // 86400 + 1) * 86400 AS midnight,
           least(lead(dt) OVER (PARTITION BY source_stream ORDER BY dt), dt + 14400) AS held_until
    FROM readings
    WHERE dt IS NOT NULL AND wind_speed BETWEEN 0 AND 120
    GROUP BY source_stream, dt
), pieces AS (
    SELECT source_stream, speed, dt AS began, least(held_until, midnight) - dt AS span FROM held
    UNION ALL
    SELECT source_stream, speed, midnight, held_until - midnight FROM held WHERE held_until > midnight
)
SELECT source_stream,
       year(make_timestamp(began * 1000000))::INT AS obs_year, month(make_timestamp(began * 1000000))::INT AS obs_month,
       sum(span)::BIGINT AS covered_seconds,
       sum(if(speed >= 3 AND speed < 25, (pow(least(speed, 12), 3) - 27) / (1728 - 27), 0) * span)
           / covered_seconds AS capacity_factor,
       sum(if(speed < 3, span, 0)) / covered_seconds AS calm_share,
       sum(if(speed >= 25, span, 0)) / covered_seconds AS storm_share
FROM pieces
GROUP BY source_stream, obs_year, obs_month
