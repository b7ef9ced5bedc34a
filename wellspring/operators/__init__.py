"""operators of the wellspring package."""
