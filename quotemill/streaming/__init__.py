"""Structured Streaming jobs that incrementally update tables as new files arrive.

No job sets a watermark, because backfills arrive months late and must still be processed.
"""
