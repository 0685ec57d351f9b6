"""Column expressions and NumPy helpers that process Arrow batches on executors."""
