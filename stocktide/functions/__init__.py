"""Column expressions and a few array kernels that run on executors."""
