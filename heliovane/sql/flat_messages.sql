(SELECT *, {{strict_fields}} FROM (SELECT *, {{flat_fields}} AS fields FROM {{message_documents}}))
