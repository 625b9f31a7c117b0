"""Data sources: stored datasets, uploaded files, literal rows and the price API."""
