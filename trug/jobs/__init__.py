"""Batch jobs that validate paths and settings, run the operators and write the results."""
