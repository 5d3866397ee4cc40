SELECT source_stream, dt AS from_dt, lead(dt) OVER timeline AS to_dt,
       (lead(hundredths) OVER timeline - hundredths) / 100 AS wind_change
FROM {{wind_points}}
WINDOW timeline AS (PARTITION BY source_stream ORDER BY dt)
QUALIFY to_dt - from_dt <= 10800 AND abs(wind_change) >= 20
