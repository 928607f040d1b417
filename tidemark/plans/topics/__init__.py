"""Jobs that poll topics and manage their cursors."""
