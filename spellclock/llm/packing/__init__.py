"""Packing tokenised documents into training sequences."""
