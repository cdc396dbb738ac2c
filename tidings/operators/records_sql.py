"""SQL statements of what the record jobs compute, for cross-checking them in
DuckDB over the same tables (registered as views under their table names).

They state the parse field by field with DuckDB's JSON functions: a payload
that is not one JSON object gives all nulls; a string field takes a JSON string
as is and any other JSON value as its compact JSON text; an integer field takes
only a JSON integer within 32 bits.
"""

from __future__ import annotations

from tidings.schema import POST_SCHEMA, STORE_COLUMNS, SUBSCRIBED_TOPICS

_TOPICS = ", ".join(f"'{t}'" for t in SUBSCRIBED_TOPICS)


def _escape_supplementary(text: str) -> str:
    # Re-serialized JSON writes characters beyond U+FFFF as two \\uXXXX escapes
    # (a UTF-16 surrogate pair, upper-case hex), as Spark's JSON writer does.
    return (
        f"array_to_string(list_transform(string_split({text}, ''), lambda ch: CASE WHEN unicode(ch) > 65535 "
        "THEN printf('\\u%04X\\u%04X', 55296 + ((unicode(ch) - 65536) >> 10), "
        "56320 + ((unicode(ch) - 65536) & 1023)) ELSE ch END), '')"
    )


def _field(name: str, type_name: str) -> str:
    path = f"'$.{name}'"
    if type_name == "string":
        value = (
            f"CASE json_type(v, {path}) WHEN 'VARCHAR' THEN v ->> {path} WHEN 'NULL' THEN NULL "
            f"ELSE {_escape_supplementary(f'json_extract(v, {path})::VARCHAR')} END"
        )
    else:
        number = f"TRY_CAST(json_extract(v, {path})::VARCHAR AS BIGINT)"
        value = (
            f"CASE WHEN json_type(v, {path}) IN ('UBIGINT', 'BIGINT') "
            f"AND {number} BETWEEN -2147483648 AND 2147483647 THEN CAST({number} AS INTEGER) END"
        )
    return f"CASE WHEN is_object THEN {value} END AS {name}"


_FIELDS = ",\n       ".join(_field(f.name, f.dataType.simpleString()) for f in POST_SCHEMA.fields)


def _posts(records: str) -> str:
    return f"""
WITH d AS (
  SELECT topic, partition, "offset", timestamp, try(decode(value)) AS v FROM {records}
), o AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS is_object FROM d
), p AS (
  SELECT topic, partition, "offset", timestamp, is_object, CASE WHEN is_object THEN v END AS v FROM o
)
SELECT topic, partition, "offset",
       {_FIELDS},
       timestamp
FROM p"""


# Every record, all topics, repeats kept, with its payload parsed and flattened.
FLATTEN_POSTS_SQL = _posts("envelopes")

# The post table: one row per identity of the subscribed topics, parsed.
INGEST_POSTS_SQL = _posts(
    f"(SELECT DISTINCT topic, partition, \"offset\", timestamp, value FROM envelopes "
    f"WHERE topic IN ({_TOPICS}))"
)

_STORE = ", ".join(f'"{c}"' for c in STORE_COLUMNS)
_INCOMING = ", ".join(f'i."{c}"' for c in STORE_COLUMNS[1:])

# The post store with each retried insert removed (smallest doc_id per identity).
DEDUPE_STORE_SQL = f"""
SELECT {_STORE} FROM stored_posts WHERE partition IS NULL OR "offset" IS NULL
UNION ALL
SELECT {_STORE} FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY doc_id) AS rn
  FROM stored_posts WHERE partition IS NOT NULL AND "offset" IS NOT NULL
) WHERE rn = 1"""

# The post store after upserting the post table built from the topic records.
UPSERT_STORE_SQL = f"""
WITH incoming AS ({INGEST_POSTS_SQL}
), keyed AS (
  SELECT * FROM stored_posts WHERE partition IS NOT NULL AND "offset" IS NOT NULL
), firsts AS (
  SELECT topic, partition, "offset", min(doc_id) AS doc_id FROM keyed GROUP BY topic, partition, "offset"
)
SELECT {_STORE} FROM stored_posts WHERE partition IS NULL OR "offset" IS NULL
UNION ALL
SELECT {_STORE} FROM keyed k
WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.topic = k.topic AND i.partition = k.partition AND i."offset" = k."offset"
)
UNION ALL
SELECT coalesce(f.doc_id, i.topic || '/' || CAST(i.partition AS VARCHAR) || '/' || CAST(i."offset" AS VARCHAR)) AS doc_id,
       {_INCOMING}
FROM incoming i LEFT JOIN firsts f
  ON f.topic = i.topic AND f.partition = i.partition AND f."offset" = i."offset\""""
