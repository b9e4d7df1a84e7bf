"""Data sources and sinks: schemas, readers and output tables."""
