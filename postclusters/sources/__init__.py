"""Sources and sinks: typed tables, dump lines and their quarantine."""
