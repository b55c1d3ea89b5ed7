"""Structured Streaming jobs over the chart feed."""
