"""Access to the SQL statements that restate what individual jobs compute.

The statements live next to the code they describe: ``.sql`` files in
``tidings/operators/sql`` and constants in ``tidings.operators.records_sql``.
They are written for DuckDB and serve as independent cross-checks in tests.
"""

from __future__ import annotations

from importlib.resources import files

from tidings.operators import records_sql
from tidings.plans import activity_sql


def operator_sql(name: str) -> str:
    return files("tidings.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Job name -> SQL over tables registered under their own names."""
    by_file = {
        "strip_urls": "strip_urls",
        "strip_html": "strip_html",
        "strip_mentions": "strip_mentions",
        "strip_hashtags": "strip_hashtags",
        "squeeze_spaces": "squeeze_spaces",
        "strip_punctuation": "strip_punctuation",
        "strip_emoji": "strip_emoji",
        "strip_emoji_reference_ranges": "strip_emoji_legacy_ranges",
        "lowercase": "lowercase",
        "tokenize_posts": "tokenize_posts",
        "token_positions": "token_positions",
        "drop_stop_words": "drop_stop_words",
        "contraction_variants": "contraction_variants",
        "expand_contractions": "expand_contractions",
        "lexicon_csv": "lexicon_csv",
        "load_abbreviation_lexicons": "load_abbreviation_lexicons",
        "expand_abbreviations": "expand_abbreviations",
        "emoji_to_words": "emoji_to_words",
        "lexicon_invert": "lexicon_invert",
        "emoticon_variants": "emoticon_variants",
        "lemma_table_top_pos": "lemma_table_top_pos",
        "lemmatize": "lemmatize",
        "lemmatize_stream": "lemmatize",
        "tag_category": "tag_category",
        "dedupe_envelopes": "dedupe_envelopes",
        "topic_source": "topic_source",
        "topic_routing": "topic_routing",
    }
    out = {job: operator_sql(file) for job, file in by_file.items()}
    out.update(
        {
            "flatten_posts": records_sql.FLATTEN_POSTS_SQL,
            "ingest_topics_backfill": records_sql.INGEST_POSTS_SQL,
            "ingest_topics_stream": records_sql.INGEST_POSTS_SQL,
            "hourly_topic_activity": activity_sql.HOURLY_ACTIVITY_SQL,
            "track_user_profiles": activity_sql.USER_PROFILES_SQL,
            "author_sessions": activity_sql.AUTHOR_SESSIONS_SQL,
            "find_lost_records": activity_sql.LOST_RECORDS_SQL,
            "feed_delay": activity_sql.FEED_DELAY_SQL,
            "related_tickers": activity_sql.RELATED_TICKERS_SQL,
            "reconcile_posts_store": activity_sql.RECONCILE_STORE_SQL,
            "dedupe_posts_store": records_sql.DEDUPE_STORE_SQL,
            "upsert_posts_store": records_sql.UPSERT_STORE_SQL,
        }
    )
    return out
