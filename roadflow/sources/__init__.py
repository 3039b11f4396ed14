"""Data sources and sinks: the message topic, the JSON lake and Parquet tables."""
