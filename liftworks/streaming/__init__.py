"""Structured Streaming jobs that update results incrementally.

No job uses a watermark, so late events are never dropped and results match the batch jobs. Each job
stores its tables and checkpoint in one output directory and resumes from there.
"""
