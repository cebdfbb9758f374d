"""Structured Streaming jobs that process all available data and resume from a checkpoint."""
