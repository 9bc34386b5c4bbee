"""Reading and writing: landed tables, fetched pages, fan-out planning, JSON Lines, sinks and tables."""
