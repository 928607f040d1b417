"""Models trained on the collection, its change feed and the replay tracker."""
