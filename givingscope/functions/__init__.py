"""Column expressions shared by the jobs: dates, text keys and scoring rules."""
