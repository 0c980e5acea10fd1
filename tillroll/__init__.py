"""PySpark ingestion, data quality checks, marts and reports for e-commerce sales data."""

__version__ = "0.1.0"
