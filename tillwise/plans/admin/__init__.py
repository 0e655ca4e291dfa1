"""Warehouse administration: load, validation and reset jobs, and the full analytics run."""
