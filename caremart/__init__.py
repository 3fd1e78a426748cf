"""Caremart: PySpark ingestion, warehouse loading and reporting for a network of clinics."""

__version__ = "0.1.0"
