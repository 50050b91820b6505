"""Ledger and loan analytics: graph analysis, approximate aggregates and small predictive models."""
