"""Structured Streaming jobs that incrementally update a store as files arrive.

None of them uses a watermark, because backfills arrive years late and must still be processed.
"""
