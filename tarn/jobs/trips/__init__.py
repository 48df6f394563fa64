"""Jobs that load, correct, maintain and analyze the taxi trip table."""
