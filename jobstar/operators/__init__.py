"""DataFrame operators: numbering, dimensions, key maintenance, checks, extraction, analytics."""
