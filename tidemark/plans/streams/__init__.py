"""Jobs that consume the feeds as streams."""
