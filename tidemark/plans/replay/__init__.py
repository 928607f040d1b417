"""Jobs that find and queue the files that need replaying."""
