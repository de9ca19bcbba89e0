"""Point-in-time resolution of external security ids and validation of their mappings."""
