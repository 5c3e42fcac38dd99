"""Column expressions shared by the operators, marts and streams."""
