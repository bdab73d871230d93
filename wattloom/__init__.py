"""Batch and streaming jobs that turn five-minute electricity market feeds into tables and reports."""

__version__ = "0.1.0"
