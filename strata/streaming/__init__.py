"""Structured Streaming jobs: sessionization of web events with a watermark and a recoverable sink."""
