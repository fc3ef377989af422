"""Operators: normalisation, constraint checks, joins and profiles."""
