"""Structured Streaming operators and utilities for running restartable queries."""
