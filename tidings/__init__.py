"""tidings: ingest and normalize streams of social posts with Spark.

The package turns raw topic records (JSON posts on named topics) into typed,
per-topic post tables, and cleans post text with composable DataFrame
operators that run unchanged on batch tables and on streams.

Layout:
  functions/  column expressions: patterns, text rewrites, lexicon lookups
  sources/    topic records, stored posts and lexicon tables
  operators/  DataFrame -> DataFrame steps (records, text, lexicons, store)
  plans/      end-to-end batch jobs (ingest backfill, cleaning, store merges)
  streaming/  streaming jobs (topic ingest, routing, cleaning, lemmas)
  sinks/      replay-safe table and document sinks
"""

from tidings.schema import POST_FIELDS, POST_SCHEMA, SUBSCRIBED_TOPICS

__all__ = ["POST_FIELDS", "POST_SCHEMA", "SUBSCRIBED_TOPICS"]
