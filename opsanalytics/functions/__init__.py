"""Column expressions shared by the jobs: keys, text, time, code tables and JSON."""
