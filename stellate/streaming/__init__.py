"""Structured Streaming versions of the click-stream and post jobs."""
