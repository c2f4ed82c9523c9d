"""Sources and sinks: raw landing tables, line and document readers, writers."""
