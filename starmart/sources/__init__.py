"""Sources and sinks: raw tables, warehouse layers, loads and archives."""
