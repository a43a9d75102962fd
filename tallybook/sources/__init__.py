"""Readers and writers for Parquet tables, the CDC topic, databases and committed job state."""
