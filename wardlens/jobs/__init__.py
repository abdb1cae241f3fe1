"""Batch jobs that publish their results to a workspace. All are safe to interrupt and rerun."""
