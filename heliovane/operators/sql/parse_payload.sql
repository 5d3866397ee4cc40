SELECT msg_offset, {{observation_columns}}, document IS NOT NULL AS is_readable FROM {{flat_messages}}
