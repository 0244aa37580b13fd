"""Structured Streaming jobs.

Each job takes ``(spark, source, target)`` like a batch job and stores its checkpoint in the
target, so restarting it with the same target resumes where it stopped.
"""
