"""Structured Streaming versions of the sensor jobs."""
