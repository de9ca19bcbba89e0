"""Schemas, readers, writers and shared storage for intermediate tables."""
