"""Schema definitions, file readers, and codecs for click messages and JSON documents."""
