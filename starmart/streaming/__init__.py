"""Structured Streaming loads of the arrivals fact and running port counts."""
