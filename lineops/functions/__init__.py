"""Column expressions shared by the operators: time facts, exact rounding, text normalization."""
