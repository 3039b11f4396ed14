"""Column expressions shared by batch and streaming jobs. All use only built-in Spark functions."""
