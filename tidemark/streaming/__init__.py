"""Structured Streaming consumers. Each runs under a named subscription and resumes after a restart."""
