"""Utilities that make jobs resilient to data skew and executor loss."""
