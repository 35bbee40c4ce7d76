"""Column expressions: text parsing, keys, dates and calendars."""
