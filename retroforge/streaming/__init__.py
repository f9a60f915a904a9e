"""Structured Streaming jobs over arriving raw reaction batches."""
