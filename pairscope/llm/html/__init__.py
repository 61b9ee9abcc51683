"""Main content extraction for web pages, based on text and punctuation statistics per tag path."""
