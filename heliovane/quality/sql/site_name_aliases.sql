WITH strangers AS (
    SELECT * FROM stream_readings ANTI JOIN sites USING (source_stream) WHERE source_stream IS NOT NULL
), usual_positions AS (
    SELECT source_stream, lat, lon
    FROM strangers
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY source_stream, lat, lon
    QUALIFY row_number() OVER (PARTITION BY source_stream ORDER BY count(*) DESC, lat DESC, lon DESC) = 1
), clues AS (
    SELECT n.source_stream, n_rows,
           (SELECT if(count(*) = 1, min(s.source_stream), NULL) FROM sites s
            WHERE lower(trim(s.source_stream)) = lower(trim(n.source_stream))) AS by_name,
           (SELECT if(count(*) = 1, min(s.source_stream), NULL) FROM sites s
            WHERE s.lat = p.lat AND s.lon = p.lon) AS by_position
    FROM (SELECT source_stream, count(*) AS n_rows FROM strangers GROUP BY ALL) n
    LEFT JOIN usual_positions p ON p.source_stream = n.source_stream
)
SELECT source_stream, n_rows, coalesce(by_name, by_position) AS configured_site,
       CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_position IS NOT NULL THEN 'position' END AS matched_by
FROM clues
