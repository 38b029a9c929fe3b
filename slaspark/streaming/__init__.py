"""Structured Streaming jobs over the ticket export read as a stream of files."""
