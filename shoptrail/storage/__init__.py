"""Output storage: atomically published folders, incremental tables and scratch space."""
