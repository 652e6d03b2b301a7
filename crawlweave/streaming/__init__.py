"""Structured Streaming jobs.

Late data must never be dropped, so these jobs use no watermarks. Each job keeps its state in
published tables and applies micro-batches idempotently. Results are therefore independent of
arrival order, micro-batch boundaries and restarts.
"""
