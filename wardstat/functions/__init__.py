"""Column expressions and text parsing rules."""
