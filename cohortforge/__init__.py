"""Build patient cohorts, features and clusters from electronic health records with Spark."""

__version__ = "0.1.0"
