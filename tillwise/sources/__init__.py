"""Data sources and sinks: files, SQL databases, the warehouse folder and shared scratch space."""
