"""Jobs that process the film permit archive and the feed of downloaded permits."""
