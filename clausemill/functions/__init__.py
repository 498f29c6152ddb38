"""Column expressions: no jobs, no shuffles, no files."""
