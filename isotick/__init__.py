"""Spark jobs for weather readings and security prices."""

__version__ = "0.1.0"
