"""Structured Streaming jobs that incrementally update result tables.

No job sets a watermark, because rows can arrive months late and must still be counted. Each query function replays
stored tables through its job; :func:`patronage.streaming.runner.follow` runs the same job on live folders.
"""
