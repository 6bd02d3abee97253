"""Fair scoring of candidates rated by multiple reviewers, built on Apache Spark."""

__version__ = "0.1.0"
