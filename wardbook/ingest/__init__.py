"""Validation and conversion of raw exports into typed, keyed stay records."""
