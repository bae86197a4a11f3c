"""Readers that parse the raw JSON feeds into typed rows."""
