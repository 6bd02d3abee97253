"""Applicant jobs: profiles, origins, schools, and patterns across programmes and years."""
