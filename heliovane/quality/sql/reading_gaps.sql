SELECT source_stream, dt AS gap_start, lead(dt) OVER (PARTITION BY source_stream ORDER BY dt) AS gap_end,
       gap_end - gap_start AS gap_seconds
FROM (SELECT DISTINCT source_stream, dt FROM readings WHERE dt IS NOT NULL)
QUALIFY gap_seconds > 21600
