"""Column expressions shared by the jobs (text, numbers, topics, JSON, time)."""
