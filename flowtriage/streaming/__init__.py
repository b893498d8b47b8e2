"""Structured Streaming jobs over the flow records and the score feed."""
