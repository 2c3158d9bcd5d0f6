SELECT response_id, fetched_at, data_source, symbol, body FROM {{responses}} WHERE status = 200 AND NOT usable
