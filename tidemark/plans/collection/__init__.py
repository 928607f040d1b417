"""Jobs that process the collection's snapshot and change history."""
