"""End-to-end jobs that read from storage, publish the marts and keep them up to date."""
