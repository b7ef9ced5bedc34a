"""plans of the wellspring package."""
