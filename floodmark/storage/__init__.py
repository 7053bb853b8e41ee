"""Storage for tables, models and intermediate results."""
