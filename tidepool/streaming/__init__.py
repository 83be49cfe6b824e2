"""Structured Streaming versions of the load, model and report jobs."""
