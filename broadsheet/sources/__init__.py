"""Readers and writers for the raw feed, extracted CSV files, and stored collections and tables."""
