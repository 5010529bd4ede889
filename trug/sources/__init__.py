"""Readers and writers for input tables, basket files, uploads and stored results."""
