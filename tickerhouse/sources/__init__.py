"""Readers and parsers for raw data from the collectors."""
