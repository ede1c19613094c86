"""Structured Streaming jobs: file ingest into tables and running counts.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarted on the same checkpoint neither repeats nor skips input. Runs use
`availableNow` triggers: process what has landed, then stop, as a scheduled
incremental job does.
"""
