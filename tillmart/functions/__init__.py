"""Column expressions shared by the jobs: conditions, measures and labels."""
