SELECT {{observation_columns}} FROM {{flat_or_wrapped_messages}}
