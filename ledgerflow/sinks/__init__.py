"""Writers: topics and serving tables."""
