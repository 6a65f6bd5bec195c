"""Near-duplicate detection and document fingerprinting."""
