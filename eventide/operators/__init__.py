"""Reusable DataFrame operators: ordered scans, joins, windows and top-k."""
