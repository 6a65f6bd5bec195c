"""Validation and receipts for events ingested into the event table."""
