"""Tests for the tidemark library."""
