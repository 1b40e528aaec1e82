"""Batch and incremental warehouse jobs on Apache Spark."""
