"""Readers and writers for staging, the lake, city files, marts and shared scratch space."""
