"""Column expressions shared by the operators: strict text parsing, ordering keys, rounding."""
