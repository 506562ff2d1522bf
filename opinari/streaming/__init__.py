"""Structured Streaming jobs with restart-safe sinks: the inbox and request streams."""
