"""Structured Streaming implementations of the collector and the health tables."""
