"""Structured Streaming implementation of the study pipeline."""
