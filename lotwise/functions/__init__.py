"""Column expressions for safe arithmetic, dates, symbols and display formatting."""
