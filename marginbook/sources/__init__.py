"""Readers for the exchange's exports, stored as tables or as raw CSV files with varying headers."""
