"""Batch jobs that handle their own input and output."""
