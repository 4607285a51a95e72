"""Structured Streaming jobs that incrementally update tables as exports arrive.

Exports contain rows that are years late and dates that are years in the future, so no job uses a
watermark or drops late data. The daily fact table is an aggregation in Spark's state store. Jobs
that must track every commit, or update and reorder earlier rows, keep that state in their own
tables and look it up by the keys of each micro-batch.
"""
