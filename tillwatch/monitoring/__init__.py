"""Monitoring of job duration, throughput and cost."""
