"""Shared DataFrame operators that handle key skew."""
