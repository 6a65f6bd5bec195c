"""Render conversations as training text and mark the spans included in the loss."""
