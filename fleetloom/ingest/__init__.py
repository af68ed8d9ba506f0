"""Ingestion of event files into the raw table, and load audits."""
