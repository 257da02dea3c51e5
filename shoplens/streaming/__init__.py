"""Structured Streaming versions of the incremental reports and the tag table."""
