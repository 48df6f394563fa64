"""Jobs that load application logs and analyze their errors."""
