"""Operators for preparing training text: filters, scans, joins, mixing, search and sharding."""
