"""Sources and sinks: raw comma-separated lines in, text and JSON files out."""
