"""Transformations and reports, each a lazy function of DataFrames.

Modules: ``clean`` (repairs), ``metrics`` (daily metrics and roll-ups),
``audience`` (active users, trends, churn), ``retention``, ``titles``,
``users``, ``distribution``, ``approximate`` (sketches), ``delivery`` (raw JSON
lines), ``quality`` (rule-driven checks) and ``learning`` (ALS, k-means).
"""
