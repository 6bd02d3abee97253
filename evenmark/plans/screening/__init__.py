"""Sheets, dashboards and reports for application screening."""
