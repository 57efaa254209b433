"""Composite plans: search, coding audit, analytics, ingestion and
reconciliation jobs built from the operators."""
