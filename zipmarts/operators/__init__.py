"""Reusable DataFrame operators: keyed merges, cursor scans, joins and statistics."""
