"""Clinic appointments pipeline, from CSV ingestion to the curated table and its dashboard."""
