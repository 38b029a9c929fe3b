"""Column expressions: date parsing, business days, rounding and text parsing."""
