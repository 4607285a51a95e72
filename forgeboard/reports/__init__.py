"""Analytical reports built on the models.

All window functions run on pre-aggregated data, where a partition has at most one row per day,
export or distinct value. This avoids task skew from the most active repositories and authors.
"""
