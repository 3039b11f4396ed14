"""Long-running consumers of the message topic, each resumable from its own checkpoint."""
