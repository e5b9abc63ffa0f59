"""Column expressions shared by every job: dates, money, status labels, text formats."""
