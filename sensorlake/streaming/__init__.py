"""Structured Streaming jobs that land, reduce and archive message topics."""
