"""Streaming jobs that update tables incrementally as records arrive.

Records can arrive days late and must still be counted, so no job here uses a watermark. Each job
produces the same final table regardless of arrival order, batch boundaries and restarts.
"""
