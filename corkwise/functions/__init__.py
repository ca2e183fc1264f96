"""Column expressions for name comparison, numeric parsing and number formatting."""
