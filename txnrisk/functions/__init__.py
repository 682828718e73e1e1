"""Row-level helpers that build Spark SQL expression strings.

Strings compose like Column objects, but a wide projection takes one JVM call instead of hundreds.
"""
