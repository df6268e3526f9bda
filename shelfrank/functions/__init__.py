"""Column expressions and executor-side numeric helpers."""
