"""Structured Streaming jobs. They take the same ``(spark, source, output)`` arguments as batch jobs."""
