"""Data sources, sinks and storage formats."""
