"""Structured Streaming jobs that keep the remote tables and reports current."""
