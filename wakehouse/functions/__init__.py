"""Column expressions shared by all jobs: time arithmetic, JSON values and file keys."""
