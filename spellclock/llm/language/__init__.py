"""Language identification using character-level language models."""
