"""Which fields and types the payloads of each topic really have, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.times import utc_date
from tidings.operators.records import JSON_ONLY, dedupe_records, one_object, payload_text
from tidings.schema import POST_FIELDS, POST_SCHEMA

_EXPECTED = {f.name: f.dataType.typeName() for f in POST_SCHEMA}


def _type(value: Column) -> Column:
    """The JSON type of a variant; whole numbers of 32 bits are ``integer``."""
    name = F.schema_of_variant(value)
    small = F.try_variant_get(value, "$", "int").isNotNull()
    return (
        F.when(name == "BIGINT", F.when(small, "integer").otherwise("number"))
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name == "VOID", "null")
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def allow_repeated_members(spark: SparkSession) -> None:
    """Let variants hold objects with a repeated member, unless the session says otherwise."""
    name = "spark.sql.variant.allowDuplicateKeys"
    if spark.conf.get(name, "false") == "false":
        spark.conf.set(name, "true")


def payload_drift(records: DataFrame) -> DataFrame:
    """(topic, day, field, type, records, expected) for each type that a field has on a day.

    Counts records whose payload is one JSON object, once for each identity. A
    post field that a record lacks has the type ``missing``. Of a repeated
    member the last value counts.
    """
    allow_repeated_members(records.sparkSession)
    text = dedupe_records(records.select("topic", "partition", "offset", "timestamp", "value")).select(
        "topic", utc_date("timestamp").alias("day"), payload_text(F.col("value")).alias("text")
    )
    members = F.map_entries(F.from_json("text", "map<string,variant>", JSON_ONLY))
    read = text.where(one_object(F.col("text"))).select("topic", "day", members.alias("members"))
    typed = F.transform("members", lambda m: F.struct(m["key"].alias("field"), _type(m["value"]).alias("type")))
    named = read.select("topic", "day", typed.alias("members"), F.transform("members", lambda m: m["key"]).alias("names"))
    last = F.filter("members", lambda m, k: ~F.array_contains(F.slice("names", k + 2, F.size("names")), m["field"]))
    lacking = F.transform(
        F.array_except(F.array(*map(F.lit, POST_FIELDS)), F.col("names")),
        lambda name: F.struct(name.alias("field"), F.lit("missing").alias("type")),
    )
    fields = named.select("topic", "day", F.inline(F.concat(last, lacking)))
    agreed = [(F.col("field") == name) & (F.col("type") == kind) for name, kind in _EXPECTED.items()]
    expected = agreed[0]
    for field in agreed[1:]:
        expected = expected | field
    return fields.groupBy("topic", "day", "field", "type").agg(F.count("*").alias("records")).withColumn("expected", expected)
