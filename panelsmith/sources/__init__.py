"""Readers for landing tables, and crash-safe writers for results."""
