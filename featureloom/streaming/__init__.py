"""Structured Streaming queries that ingest, score, monitor and match incoming rows.

Each builder returns an unstarted ``DataStreamWriter``, so the caller chooses the trigger. All
writes are exactly-once: a stopped or failed query can be restarted with the same table and
checkpoint directories without losing or duplicating rows.
"""
