"""Structured Streaming jobs of both result profiles and window functions on
closed stream windows."""
