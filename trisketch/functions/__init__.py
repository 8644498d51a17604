"""Column expressions shared by the operators: hashing, parsing and medians."""
