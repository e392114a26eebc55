"""Fraud detection: checkout patterns, rule-based scoring, alerts and account linkage."""
