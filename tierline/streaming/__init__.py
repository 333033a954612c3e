"""Structured Streaming jobs: event validation and the vehicle store."""
