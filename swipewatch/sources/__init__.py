"""Data sources and sinks: input tables, CSV datasets, message channels and stored tables."""
