"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` with its checkpoint location
set, so the caller chooses the trigger. No job sets a watermark: events from phones can arrive weeks
late, and late data must not be dropped.
"""
