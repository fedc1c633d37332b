"""Column expressions shared by the jobs: dates, text and exact rounding."""
