"""Incident analytics on Spark.

Cleans delivered incident records (missing-value rules, code decoding,
coordinate back-fill from a gazetteer) and answers the cross-filtered
questions of an incident dashboard: counts by year, month or day, race
shares, state totals, map points and selection summaries.

Every operator is a DataFrame transformation built from Spark built-ins, so
Catalyst can push filters into the scans, prune columns and plan partial
aggregation before each shuffle.
"""
