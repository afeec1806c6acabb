"""Structured Streaming versions of the count-min sketch and of arm statistics."""
