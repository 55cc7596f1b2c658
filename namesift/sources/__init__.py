"""Sources and sinks for capture files, stored tables and text-format scores."""
