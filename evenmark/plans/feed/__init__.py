"""Batch jobs on the change feed of the scoring portal."""
