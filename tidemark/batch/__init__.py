"""Batch consumers that read the change feed or a snapshot once and update stored tables."""
