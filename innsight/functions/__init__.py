"""Column expressions shared by the jobs: stay intervals, prices, text keys."""
