"""Batch jobs that run operators against stored tables: loads, backfills, maintenance and reports."""
