"""Batch jobs that compose the operators and write the results."""
