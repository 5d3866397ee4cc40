(
SELECT *, {{strict_fields}}
FROM (
    SELECT *, CASE WHEN json_type(document, '$._airbyte_data') = 'OBJECT'
        THEN json_extract(json_extract(document, '$._airbyte_data'), [
            '$.dt', '$.coord.lat', '$.coord.lon', '$.main.temp', '$.main.humidity', '$.wind.speed', '$.clouds.all',
            '$.source_stream'
        ])
        ELSE {{flat_fields}} END AS fields
    FROM {{message_documents}}
)
)
