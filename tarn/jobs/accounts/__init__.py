"""Jobs that process account-level API events from the web application."""
