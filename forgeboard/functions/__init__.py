"""Column expressions shared by the models. All are native, and none depends on the session zone."""
