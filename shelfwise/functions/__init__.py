"""Column expressions shared by the operators: text cleaning, safe ratios,
number formatting and keyword intent rules."""
