SELECT * FROM {{kept}} WHERE date IS NOT NULL
