"""Word-level reports on misspellings, typo types and likely corrections."""
