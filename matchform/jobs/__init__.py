"""Batch jobs that read input directories and write tables. Each is safe to rerun if interrupted."""
