"""Idempotent batch write jobs. Each can be rerun after a failure without creating duplicates."""
