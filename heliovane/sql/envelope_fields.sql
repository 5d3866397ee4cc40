json_extract_string(document, [
    '$._airbyte_data.dt',
    '$._airbyte_data.coord.lat',
    '$._airbyte_data.coord.lon',
    '$._airbyte_data.main.temp',
    '$._airbyte_data.main.humidity',
    '$._airbyte_data.wind.speed',
    '$._airbyte_data.clouds.all'
])
