"""Sources and sinks: table and text scans, JSON-lines parsing, text writers, output folders."""
