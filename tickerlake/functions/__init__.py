"""Column expressions: normalising vendor values and exact decimal rounding."""
