"""Batch jobs that move data between the raw, staging and processed zones."""
