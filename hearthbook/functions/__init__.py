"""Column expressions for text, money, dates and the typed fields of feed entries."""
