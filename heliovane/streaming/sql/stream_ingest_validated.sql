SELECT msg_offset,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN dt IS NOT NULL AND source_stream <> '' THEN 'accepted'
            ELSE 'no_key' END AS status,
       {{observation_columns}}
FROM {{flat_or_wrapped_messages}}
