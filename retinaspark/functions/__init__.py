"""Column expressions and per-image NumPy kernels."""
