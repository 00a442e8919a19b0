"""Input format readers and output table storage."""
