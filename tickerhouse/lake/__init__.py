"""Data lake table definitions and loaders."""
