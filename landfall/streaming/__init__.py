"""Structured Streaming jobs. Each reads a folder that new files land in, keeps its progress in a
checkpoint, and writes idempotently, so a stopped job restarts without losing or repeating data."""
