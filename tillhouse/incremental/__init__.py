"""Idempotent merges of nightly deltas into an existing warehouse."""
