"""Batch jobs that chain operators and write to a warehouse. Every job is idempotent."""
