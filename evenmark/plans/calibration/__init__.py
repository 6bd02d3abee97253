"""Reviewer calibration: differences between reviewers and the impact of adjusting for them."""
