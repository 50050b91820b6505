"""Readers and writers for CSV deliveries, Parquet extracts, warehouse tables and databases."""
