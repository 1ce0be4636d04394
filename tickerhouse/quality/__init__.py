"""Data quality: rule suites, fetch validation, table assertions and source profiling."""
