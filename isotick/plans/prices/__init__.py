"""Vendor price feed ingestion and analytics on the stored price table."""
