"""Health checks and reports for the feed, the topic and the data layers."""
