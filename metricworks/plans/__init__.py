"""Analytics jobs, organized into one package per domain.

Each job is a function of ``(spark, source)`` that applies operators to its domain's tables and
returns the result. Jobs that also publish tables or write a run report take ``output``, the
output directory.
"""
