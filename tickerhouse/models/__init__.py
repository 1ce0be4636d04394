"""Transformations from raw data to bronze, silver and gold tables. They perform no I/O."""
