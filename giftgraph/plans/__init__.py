"""Jobs that combine several operators into a report or a persisted result."""
