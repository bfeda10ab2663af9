"""Structured Streaming pipelines over the post feed."""
