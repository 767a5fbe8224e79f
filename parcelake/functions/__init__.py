"""Column expressions for money, dates, coordinates and text."""
