"""Hypothesis tests, effect sizes and descriptive statistics for scored posts."""
