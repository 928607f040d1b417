"""Document conversion jobs: JSON serialization, key extraction and timestamp handling."""
