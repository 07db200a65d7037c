"""Column expressions for exact arithmetic, dates, typed parsing and tokenising."""
