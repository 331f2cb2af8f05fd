"""Data sources and sinks: the topic, the archive and the tables."""
