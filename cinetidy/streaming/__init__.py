"""Structured Streaming jobs: the rating update feed and the raw title dump lines.

Every job keeps its progress (and any state) in a checkpoint folder, writes through
exactly-once sinks or idempotent per-batch writes, and can be stopped and restarted
at any point without losing or repeating rows.
"""
