SELECT * FROM {{responses}}
QUALIFY row_number() OVER (PARTITION BY symbol, data_source, year, quarter, period ORDER BY response_id DESC) = 1
