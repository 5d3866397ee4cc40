WITH other_layout AS (
    SELECT *, json_extract_string(document, [
        '$._airbyte_data.current.dt',
        '$._airbyte_data.lat',
        '$._airbyte_data.lon',
        '$._airbyte_data.current.temp',
        '$._airbyte_data.current.humidity',
        '$._airbyte_data.current.wind_speed',
        '$._airbyte_data.current.clouds'
    ]) AS fields
    FROM {{history_documents}}
)
SELECT coalesce(a.dt, b.dt) AS dt, coalesce(a.lat, b.lat) AS lat, coalesce(a.lon, b.lon) AS lon,
       coalesce(a.temp, b.temp) AS temp, coalesce(a.humidity, b.humidity) AS humidity,
       coalesce(a.wind_speed, b.wind_speed) AS wind_speed, coalesce(a.clouds, b.clouds) AS clouds, source_stream
FROM {{refined_history}} a
JOIN (SELECT *, {{typed_fields}} FROM other_layout) b USING (source_stream, file_name, line_no)
