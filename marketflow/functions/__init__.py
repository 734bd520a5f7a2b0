"""Column expressions shared by the jobs: time, exact decimals and strict JSON parsing."""
