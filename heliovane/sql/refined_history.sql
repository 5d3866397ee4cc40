(SELECT *, {{typed_fields}} FROM (SELECT *, {{envelope_fields}} AS fields FROM {{history_documents}}))
