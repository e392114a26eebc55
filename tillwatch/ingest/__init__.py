"""Ingestion of JSON API responses into the raw customer and order tables."""
