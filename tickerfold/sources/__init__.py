"""Sources and sinks for external systems: the data service, files, the table store and databases."""
