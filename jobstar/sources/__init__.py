"""Sources and sinks: stored tables, object listings, CSV drops and landed files."""
