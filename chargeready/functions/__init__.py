"""Column expressions: text parsing and score arithmetic."""
