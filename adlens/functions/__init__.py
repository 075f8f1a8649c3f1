"""Column expressions shared by the jobs: text parsing and exact KPI measures."""
