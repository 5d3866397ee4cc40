json_extract(document, [
    '$.dt', '$.lat', '$.lon', '$.temp', '$.humidity', '$.wind_speed', '$.clouds', '$.source_stream'
])
