"""Tests for the backbeat library."""
