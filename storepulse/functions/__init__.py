"""Column expressions and ordered-window helpers shared by the operators."""
