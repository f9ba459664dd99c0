"""Batch jobs that load and maintain the lake. Each is safe to rerun after a failure."""
