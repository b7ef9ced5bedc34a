"""sources of the wellspring package."""
