"""Structured Streaming jobs that incrementally update order lines, totals, scores and alerts."""
