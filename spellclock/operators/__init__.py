"""Transformations for the study pipeline, plus skew-resistant joins and rankings."""
