WITH held AS (
    SELECT *, least(lead(dt) OVER (PARTITION BY source_stream ORDER BY dt), dt + 14400) AS held_until,
           (dt // 86400 + 1) * 86400 AS midnight
    FROM {{wind_points}}
), pieces AS (
    SELECT source_stream, hundredths, dt AS began, least(held_until, midnight) - dt AS span FROM held
    UNION ALL
    SELECT source_stream, hundredths, midnight, held_until - midnight FROM held WHERE held_until > midnight
)
SELECT source_stream, make_timestamp(began * 1000000)::DATE AS obs_date, sum(span)::BIGINT AS covered_seconds,
       sum(hundredths * span) / (100 * sum(span)) AS mean_wind
FROM pieces
GROUP BY ALL
