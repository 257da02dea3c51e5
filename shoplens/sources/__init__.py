"""Readers, writers and load-time checks for the shop's tables, log and documents."""
