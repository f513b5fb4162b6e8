"""Text toxicity scoring using weak supervision."""
