"""Structured Streaming jobs over message topics: decoding, re-keying,
running and windowed counts, lateness, and time-bounded stream joins."""
