"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory for its tables and checkpoint. By default, a job processes
all available input, stops and returns its result. Calling it again with the same directory resumes from the checkpoint
with exactly-once semantics. Given a trigger ``interval`` such as "1 minute", it keeps running.

Ratings can arrive months late and must still be counted, so no job sets a watermark.
"""
