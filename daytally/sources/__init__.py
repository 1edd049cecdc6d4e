"""Data sources and storage: input tables, CSV files, persisted tables and scratch space."""
