SELECT {{observation_columns}} FROM {{flat_messages}}
