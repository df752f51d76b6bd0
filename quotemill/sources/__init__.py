"""Input table readers, raw payload parsers and output table storage."""
