"""Operators of the three layers: bronze envelope, silver split, gold statistics."""
