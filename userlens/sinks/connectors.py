"""Writers for external stores, usable in place of the Parquet table layouts.

Each writer is a function ``(batch_df, batch_id) -> None`` that the ingest
job calls once per micro-batch.  Both are idempotent under a retried batch:
the Cassandra table is keyed on ``id`` (a write with the same key
overwrites), and the MongoDB collection is written with ``replace`` on the
``id`` field, which upserts.  The connectors must be on the class path; they
are not exercised by the test suite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Writer = Callable[[DataFrame, int], None]


def cassandra_options(keyspace: str, table: str, extra: dict | None = None) -> dict:
    opts = {"keyspace": keyspace, "table": table}
    opts.update(extra or {})
    return opts


def cassandra_table_ddl(keyspace: str, table: str, columns: list[str], key: str = "id",
                        replication_factor: int = 1) -> list[str]:
    """CQL that creates the keyspace and the keyed table if absent (text columns)."""
    cols = ", ".join(f"{c} {'TEXT PRIMARY KEY' if c == key else 'TEXT'}" for c in columns)
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH REPLICATION = "
        f"{{'class': 'SimpleStrategy', 'replication_factor': {int(replication_factor)}}}",
        f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({cols})",
    ]


def cassandra_writer(keyspace: str, table: str, extra: dict | None = None) -> Writer:
    """Append each batch to a Cassandra table keyed on ``id`` (writes are upserts)."""
    opts = cassandra_options(keyspace, table, extra)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("org.apache.spark.sql.cassandra").options(**opts).mode("append").save()
    return write


def mongodb_options(uri: str, database: str, collection: str, key: str = "id",
                    extra: dict | None = None) -> dict:
    opts = {"connection.uri": uri, "database": database, "collection": collection,
            "operationType": "replace", "idFieldList": key, "upsertDocument": "true"}
    opts.update(extra or {})
    return opts


def mongodb_writer(uri: str, database: str, collection: str, key: str = "id",
                   extra: dict | None = None) -> Writer:
    """Upsert each batch into a MongoDB collection by ``key``, so a replay adds nothing twice."""
    opts = mongodb_options(uri, database, collection, key, extra)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("mongodb").options(**opts).mode("append").save()
    return write
