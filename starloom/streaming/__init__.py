"""Streaming queries that incrementally update stored tables.

Reviews can arrive months or years after they are written, so these queries use no watermarks and never drop
late data. Each resumes from its checkpoint and produces the same table regardless of how the input is batched.
"""
