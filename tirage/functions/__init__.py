"""Column expressions and period arithmetic shared by the jobs."""
