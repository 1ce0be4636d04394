"""An equity data lakehouse on PySpark: ingest, validate, model and serve market data."""

__version__ = "0.1.0"
