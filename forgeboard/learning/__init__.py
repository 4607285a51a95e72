"""Predictive models trained only on activity before a cutoff date, to prevent data leakage."""
