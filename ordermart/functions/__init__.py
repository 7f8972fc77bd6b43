"""Column expressions for money, timestamps, text, distances and CSV parsing."""
