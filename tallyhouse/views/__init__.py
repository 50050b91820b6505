"""Views of individual load and mart steps, for tracing a reported value back to its source rows.

Each view takes a SparkSession and a directory of Parquet extracts, and persists nothing. Views that
read all their input through `open_ledger` also accept the root directory of a loaded warehouse.
"""
