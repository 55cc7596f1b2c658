"""Structured Streaming jobs that read a packet feed or a watched folder of capture files."""
