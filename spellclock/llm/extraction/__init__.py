"""Main content extraction for web pages."""
