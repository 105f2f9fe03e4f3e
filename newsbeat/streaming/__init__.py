"""Structured Streaming jobs. Each takes its input stream and resumes from a checkpoint."""
