"""Streaming jobs that process all available files of an input table, then stop.

Rerunning a job with the same ``output``, on a schedule or after a failure, resumes from the
checkpoint stored there. All micro-batch writes are idempotent. No watermark is used, because
late rows must still be counted.
"""
