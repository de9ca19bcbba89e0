"""Plans for processing and analysing weather stations and their readings."""
