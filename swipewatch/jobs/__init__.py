"""Batch jobs that store or publish their results."""
