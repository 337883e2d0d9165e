"""Structured Streaming jobs over landed feed files and the hand-off log."""
