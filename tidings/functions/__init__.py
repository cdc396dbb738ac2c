"""Column expressions: regex patterns, text rewrites and lexicon lookups.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs in the JVM on tables and streams alike.
"""
