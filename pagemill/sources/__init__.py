"""Sources and sinks: input tables, folders, compressed archives, downloads and stored tables."""
