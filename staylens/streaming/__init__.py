"""Structured Streaming jobs over reviews and calendar files as they arrive.

Each job keeps its progress and state in a checkpoint and writes with
exactly-once semantics, so it can be stopped and restarted at any batch
boundary without losing or repeating rows. Running counts are stored as
per-batch increments, written idempotently by batch id and summed on read.
"""
