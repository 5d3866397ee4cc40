WITH delays AS (
    SELECT source_stream, dt, epoch_us(landed_at) AS arrival, arrival // 1000000 - dt AS delay
    FROM stream_readings
    WHERE dt IS NOT NULL AND source_stream IS NOT NULL
), marked AS (
    SELECT *, max(CASE WHEN delay >= 0 THEN dt END) OVER (
        PARTITION BY source_stream ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM delays
)
SELECT source_stream, count(*) AS n_rows, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (dt < newest_before) AS n_out_of_order,
       list_sort(list(delay))[(n_rows + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * n_rows + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM marked
GROUP BY source_stream
