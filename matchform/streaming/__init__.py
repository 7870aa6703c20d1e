"""Structured Streaming jobs that incrementally maintain a store's tables.

Corrections can arrive many seasons late and must not be dropped, so no job sets a watermark. Each
job resumes from a checkpoint in its store, and writes are idempotent so batches can be replayed.
"""
