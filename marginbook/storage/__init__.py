"""Output storage: scratch tables, CSV files, published editions and keyed tables.

Existing output is never overwritten or deleted. New data is written to a new folder and becomes
visible once a small commit record pointing to that folder is published.
"""
