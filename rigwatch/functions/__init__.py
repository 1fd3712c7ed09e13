"""Column expressions shared by operators: KPI factors, tariffs, rules."""
