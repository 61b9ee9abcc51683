"""Streaming jobs that can stop and restart at any time without losing or duplicating rows."""
