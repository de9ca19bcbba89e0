"""Batch jobs that read files and write files or merge into stored tables."""
