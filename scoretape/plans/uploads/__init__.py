"""Ingestion and inspection of the CSV and JSON files that schools upload."""
