"""Column expressions for text, numbers, periods, coordinates and CSV lines."""
