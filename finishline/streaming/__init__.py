"""Structured Streaming jobs that incrementally update features, weights and predictions."""
