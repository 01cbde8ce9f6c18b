"""Column expressions and the shop's constants and channel rules."""
