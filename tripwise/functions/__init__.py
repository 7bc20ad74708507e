"""Column expressions shared by the operators: trip rules, request parsing and statistics."""
