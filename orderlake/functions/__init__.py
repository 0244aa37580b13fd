"""Column expressions for dates and times, money, text, statuses and strictly typed JSON."""
