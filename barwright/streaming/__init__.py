"""Structured Streaming jobs for landing-zone pages and the live feed.

Every job is a :class:`~barwright.streaming.job.StreamJob` that stores its checkpoint and tables in one
directory. It accepts any streaming DataFrame with the required columns and resumes from its checkpoint.
"""
