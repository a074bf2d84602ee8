"""Sources and sinks: input tables, databases, text lines, delimited files and stored tables."""
