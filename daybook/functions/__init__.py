"""Column expressions: date arithmetic, business labels and sort keys."""
