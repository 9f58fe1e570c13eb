"""Data sources and sinks: files, databases and lake tables."""
