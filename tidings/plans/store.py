"""Post-store maintenance: removing retried inserts and merging new records.

A stored document's record identity is (topic, partition, offset); legacy
documents have no partition or offset and are never touched. Identities are
combined before they are shuffled, so even one that holds a large share of all
rows doesn't gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.schema import IDENTITY, STORE_COLUMNS


def _has_identity():
    return F.col("partition").isNotNull() & F.col("offset").isNotNull()


def dedupe_store(store: DataFrame) -> DataFrame:
    """One document per identity, the smallest doc_id winning; legacy kept."""
    store = store.select(*STORE_COLUMNS)
    # Few identities repeat. They are found from their four columns alone, so
    # whole documents are not shuffled to compare them.
    keys = store.where(_has_identity()).select(*IDENTITY, "doc_id")
    repeated = keys.groupBy(*IDENTITY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = repeated.where("first <> last").drop("last")
    retried = keys.join(repeated, list(IDENTITY)).where("doc_id <> first").select("doc_id")
    return store.join(retried, "doc_id", "left_anti").select(*STORE_COLUMNS)


def new_doc_id(topic="topic", partition="partition", offset="offset"):
    """A document id for a record new to the store. It is derived from the
    identity, so a replay produces the same id, and it contains characters a
    24-hex-digit stored id cannot, so it never collides with one."""
    return F.concat_ws("/", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def merge_into_store(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """The store after upserting ``incoming`` (one row per identity).

    Documents without an identity, or whose identity is not incoming, stay as
    they were. Each incoming identity ends as one document with the incoming
    fields and timestamp; it keeps the smallest doc_id that identity had in the
    store, or gets a new one. Merging the same input again changes nothing.

    The smallest stored doc_id per identity is a partial aggregate, combined
    map-side. Stored rows meet the incoming identities in an anti-join, where
    adaptive execution splits an identity that holds a large share of the
    store; nothing gathers a group's rows in one place.
    """
    store = store.select(*STORE_COLUMNS)
    legacy = store.where(~_has_identity())
    stored = store.where(_has_identity())
    incoming = incoming.select(*STORE_COLUMNS[1:])
    first_ids = stored.groupBy(*IDENTITY).agg(F.min("doc_id").alias("_first_id"))
    untouched = stored.join(incoming.select(*IDENTITY), list(IDENTITY), "left_anti")
    updated = incoming.join(first_ids, list(IDENTITY), "left").select(
        F.coalesce(F.col("_first_id"), new_doc_id()).alias("doc_id"), *STORE_COLUMNS[1:]
    )
    return legacy.unionByName(untouched.select(*STORE_COLUMNS)).unionByName(updated)

