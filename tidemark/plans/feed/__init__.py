"""Jobs that compute change feed metrics."""
