"""Structured Streaming jobs that incrementally update stored tables as ledger rows arrive.

Late-arriving accounting rows must never be dropped, so no job sets a watermark. Each job keeps its
checkpoint in its output directory and resumes from it when restarted with the same directory.
"""
