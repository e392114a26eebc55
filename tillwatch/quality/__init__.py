"""Data quality: the quality gate, declarative tests and row-level audits."""
