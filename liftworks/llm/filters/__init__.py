"""Document filters."""
