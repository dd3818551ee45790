"""Readers and writers for instances, models, matrices and grid cases."""
