"""Column expressions and small row-level helpers used by the operators."""
