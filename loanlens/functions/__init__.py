"""Column expressions: exact money and rounding, band ladders, month keys and reproducible draws."""
