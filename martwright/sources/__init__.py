"""Data sources: input tables and staged CSV files."""
