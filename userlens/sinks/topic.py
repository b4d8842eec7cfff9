"""Publishing messages to a topic (Kafka) or to a message folder with the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_options(servers: str, topic: str | None = None, extra: dict | None = None) -> dict:
    """Options for Spark's Kafka sink."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    opts.update(extra or {})
    return opts


def publish(messages: DataFrame, fmt: str = "parquet", path: str | None = None,
            options: dict | None = None, partitions: int | None = None, mode: str = "append") -> None:
    """Write (key, value, topic[, partition]) messages.

    ``fmt="kafka"`` uses Spark's Kafka sink (the connector must be on the
    class path) and sends only the Kafka columns.  Any file format writes a
    message folder instead, keeping extra provenance columns; with a
    ``partition`` column, rows are grouped into one file set per target
    partition, so equal keys land together.  Messages are appended, as a
    producer adds to a topic.
    """
    if fmt == "kafka":
        cols = [c for c in ("key", "value", "topic", "partition") if c in messages.columns]
        messages.select(*cols).write.format("kafka").options(**(options or {})).save()
        return
    out = messages
    if "partition" in messages.columns:
        n = partitions or messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        out = out.repartition(int(n), F.col("partition"))
    out.write.mode(mode).format(fmt).options(**(options or {})).save(path)
