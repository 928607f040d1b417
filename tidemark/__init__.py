"""Change feeds, trackers and replay queues for document collections, built on PySpark."""
