"""Run history analytics for a single ledger or a fleet of databases.

The inputs are four tables: ``stages``, ``jobs`` (per-shard progress), ``tasks`` (each job's rule
snapshot) and ``commits`` (the log of job steps, which may contain late and duplicate records).
"""
