"""Structured Streaming over a folder of delivered extract files."""
