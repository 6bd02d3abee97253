"""Validation, loading and scoring of raw CSV exports in any layout."""
