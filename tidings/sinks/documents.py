"""Document-store sink: one document per record identity, upserted.

Rows are written from the executors, one client per task, in bulk batches.
Documents are keyed by (topic, partition, offset), so a retried task or a
replayed micro-batch rewrites the same documents instead of adding copies. A
client that cannot be created or written to raises, which fails the task and,
after Spark's retries, the micro-batch; the query then restarts from its
checkpoint instead of silently skipping rows. Clients are always closed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame


class DocumentClient(Protocol):
    def upsert(self, collection: str, documents: list[tuple[str, str]]) -> None:
        """Insert or replace ``(id, json_document)`` pairs in ``collection``."""

    def close(self) -> None: ...


def document_id(topic: str, partition: int, offset: int) -> str:
    return f"{topic}/{partition}/{offset}"


class DocumentWriter:
    """A ``foreachBatch`` function writing (topic, partition, offset, document) rows."""

    def __init__(self, client_factory: Callable[[], DocumentClient], bulk_size: int = 1000):
        self.client_factory = client_factory
        self.bulk_size = bulk_size

    def _write_partition(self, rows: Iterable) -> None:
        client = self.client_factory()
        try:
            pending: dict[str, list[tuple[str, str]]] = {}
            for row in rows:
                docs = pending.setdefault(row.topic, [])
                docs.append((document_id(row.topic, row.partition, row.offset), row.document))
                if len(docs) >= self.bulk_size:
                    client.upsert(row.topic, docs)
                    pending[row.topic] = []
            for topic, docs in pending.items():
                if docs:
                    client.upsert(topic, docs)
        finally:
            client.close()

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.select("topic", "partition", "offset", "document").foreachPartition(self._write_partition)


class MongoClientFactory:
    """Creates clients for a MongoDB database (needs ``pymongo``)."""

    def __init__(self, uri: str, database: str):
        self.uri = uri
        self.database = database

    def __call__(self) -> DocumentClient:
        import json

        try:
            import pymongo
        except ImportError as err:
            raise RuntimeError("the MongoDB sink needs the pymongo package") from err

        client = pymongo.MongoClient(self.uri)
        database = client[self.database]

        class _Client:
            def upsert(self, collection, documents):
                ops = [
                    pymongo.ReplaceOne({"_id": doc_id}, {"_id": doc_id, **json.loads(doc)}, upsert=True)
                    for doc_id, doc in documents
                ]
                database[collection].bulk_write(ops, ordered=False)

            def close(self):
                client.close()

        return _Client()
