"""Jobs that populate, validate and maintain the payload tracker."""
