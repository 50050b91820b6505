"""A bank ledger warehouse on PySpark: loads, marts, Form 101, data quality checks and repairs."""

__version__ = "0.1.0"
