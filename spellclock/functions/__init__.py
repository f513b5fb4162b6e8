"""Column expressions for text processing, time of day, edit distance and probability distributions."""
