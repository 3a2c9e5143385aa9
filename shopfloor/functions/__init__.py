"""Column expressions: ratios and their roll-ups, calendar parts."""
