"""functions of the wellspring package."""
