"""PySpark streaming ingestion, maintenance and analytics for a meal-order data mart."""

__version__ = "0.1.0"
