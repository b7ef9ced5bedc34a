"""streaming of the wellspring package."""
