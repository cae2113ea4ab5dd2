"""Structured Streaming jobs for incremental feature assembly, scoring and monitoring."""
