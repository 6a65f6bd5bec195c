"""Encoding, counting and packing tokens."""
