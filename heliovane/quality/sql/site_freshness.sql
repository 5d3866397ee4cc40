WITH batch AS (
    SELECT source_stream, max(dt) AS last_batch_dt FROM readings GROUP BY ALL
), streamed AS (
    SELECT source_stream, max(dt) AS last_stream_dt, max(epoch_us(landed_at) // 1000000) AS last_landed
    FROM stream_readings
    GROUP BY ALL
)
SELECT source_stream, lat IS NOT NULL AS is_configured, last_batch_dt, last_stream_dt,
       (SELECT max(last_landed) FROM streamed) - last_landed AS silent_seconds
FROM sites FULL JOIN batch USING (source_stream) FULL JOIN streamed USING (source_stream)
WHERE source_stream IS NOT NULL
