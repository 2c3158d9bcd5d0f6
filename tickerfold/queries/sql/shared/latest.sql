SELECT * FROM {{kept}} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST) = 1
