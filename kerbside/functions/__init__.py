"""Column expressions shared by the operators: JSON leaves, numbers, dates, labels, tokens."""
