"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. By default it processes all available data and
stops; given ``every``, it keeps running and triggers at that interval. No job sets a watermark,
because prices that arrive days late must still be processed.
"""
