"""Structured Streaming jobs that keep lake tables up to date.

Each job takes a stream and a lake and returns the running query. On restart, Spark replays at most the
last micro-batch, and every job processes batches idempotently.
"""
