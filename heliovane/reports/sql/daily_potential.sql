SELECT * FROM {{daily}}
