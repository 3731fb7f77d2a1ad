"""Offline store builds, backfills and candidate features."""
