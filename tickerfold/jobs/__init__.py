"""Jobs that write to a store. Each can be interrupted and rerun without losing or duplicating rows."""
