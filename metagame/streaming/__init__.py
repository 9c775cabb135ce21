"""Structured Streaming jobs over delivered tournament documents."""
