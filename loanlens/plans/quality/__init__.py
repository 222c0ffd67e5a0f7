"""Data-quality checks and the loan-book audit."""
