"""Column expressions, size guards and per-batch numeric kernels."""
