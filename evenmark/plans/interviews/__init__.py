"""Sheets, dashboards and reports for the on-site interviews."""
