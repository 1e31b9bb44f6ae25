"""Streaming jobs. Each stores its checkpoint alongside its output and resumes without data loss or duplicates.

Late data is always accepted, so no job sets a watermark: arrival order and batch boundaries do not affect results.
"""
