"""Directory utilities, checkpoint logs and shared scratch storage on any file system Spark is configured for."""
