"""Reusable DataFrame operators: latest versions, joins, sampling, shares, sketches."""
