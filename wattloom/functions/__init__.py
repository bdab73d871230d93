"""Column expressions for parsing, date and time arithmetic, and market rules."""
