"""Jobs that load, validate and maintain persistent tables."""
