"""Data sources and sinks: landed CSV files, stored tables and scratch space."""
