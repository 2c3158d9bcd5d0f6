SELECT * EXCLUDE (refreshed) FROM {{replace_peers}}
