"""Ingestion, validation and maintenance of the event lake."""
