"""Batch jobs that read their inputs, validate their output and write tables."""
