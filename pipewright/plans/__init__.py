"""Jobs: read stored tables from a folder, run operators, write sinks."""
