"""Batch jobs that load the star schema and keep it up to date."""
