"""Sources and sinks: tables, text files, CSV, topic messages, generators."""
