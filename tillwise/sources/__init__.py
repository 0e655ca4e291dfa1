"""Data sources and sinks: raw files, the warehouse, a relational database and synthetic shop data."""
