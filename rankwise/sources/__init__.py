"""Sources and sinks: landing tables, CSV files and layered catalog tables."""
