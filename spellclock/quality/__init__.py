"""Data quality reports on the input and on how the study rules affect it."""
