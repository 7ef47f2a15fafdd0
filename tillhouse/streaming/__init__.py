"""Structured Streaming versions of the loads, for data needed before the nightly batch."""
