"""Structured Streaming jobs that maintain tables with exactly-once semantics.

Clicks can arrive days late and must still be counted, so no job sets a watermark.
"""
