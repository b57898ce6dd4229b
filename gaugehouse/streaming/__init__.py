"""Structured Streaming jobs that update tables incrementally as messages arrive.

Corrections can arrive months late and must still be applied, so no job drops late data with a
watermark. Results are independent of arrival order, batch boundaries and restarts.
"""
