"""Column expressions for text cleaning, PII masking, decimal arithmetic, geography and timestamps."""
