"""Batch jobs that read input files or deliveries and write output tables."""
