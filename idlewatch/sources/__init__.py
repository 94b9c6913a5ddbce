"""Data input and output: tables, CSV directories, sinks and upsert tables."""
