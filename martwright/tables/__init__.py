"""Parquet tables and the jobs that load, modify and cluster them."""
