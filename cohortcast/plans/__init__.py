"""Batch jobs, which exchange data only through saved tables and models."""
