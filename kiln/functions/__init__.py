"""Column expressions and the small per-row helpers the jobs use."""
