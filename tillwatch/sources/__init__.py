"""Input tables with explicit schemas, and output folders and tables for jobs."""
