"""Column expressions and reusable DataFrame helpers shared by the operators."""
