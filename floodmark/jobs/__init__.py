"""Batch jobs. Each takes a `Warehouse`, applies operators and stores named tables or models."""
