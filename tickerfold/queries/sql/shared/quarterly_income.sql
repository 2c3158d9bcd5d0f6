SELECT * FROM {{quarterly income_statements}}
