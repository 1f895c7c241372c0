"""Readers for archives, manifests and tables, and writers for markers and error logs."""
