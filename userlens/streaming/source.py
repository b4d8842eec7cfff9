"""The profile topic as a stream: Kafka, or a landing folder of message files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlens.schemas import MESSAGE_SCHEMA
from userlens.session import exists

PROFILE_TOPIC = "user_profiles"
# Upper bounds on one micro-batch, so draining a large backlog runs as many
# batches of bounded size rather than one that must be persisted whole.
MAX_BYTES_PER_TRIGGER = 8 * 1024 ** 3
MAX_OFFSETS_PER_TRIGGER = 20_000_000
# Spark skips files older than a week behind the newest one unless told
# otherwise; a file can land long after it was last modified.
MAX_FILE_AGE = "36500d"


def kafka_source_options(servers: str, topic: str = PROFILE_TOPIC, starting: str = "earliest",
                         extra: dict | None = None) -> dict:
    """Kafka source options; missing offsets never fail the query."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(MAX_OFFSETS_PER_TRIGGER)}
    opts.update(extra or {})
    return opts


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: folders as they are, a single file as a glob of itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def start_time(spark: SparkSession, checkpoint: str) -> int:
    """Microseconds since 1970 (UTC) at which the query with this checkpoint first started (recorded on first call).

    The time is the driver's clock and is compared with the storage's file
    modification times, so a file landing within their clock skew of the
    start may be read or skipped.
    """
    marker = f"{checkpoint.rstrip('/')}-started"
    if not exists(spark, marker):
        spark.createDataFrame([(time.time_ns() // 1000,)], "started_micros long").coalesce(1).write.mode("overwrite").parquet(marker)
    return spark.read.parquet(marker).collect()[0][0]


def read_message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                        starting: str = "earliest", checkpoint: str | None = None,
                        options: dict | None = None, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """The topic as a streaming DataFrame with the Kafka source schema.

    ``fmt="kafka"`` reads the topic (``options`` from ``kafka_source_options``).
    Otherwise ``path`` is a landing folder (or one file) of message files.
    ``starting="latest"`` makes a new query skip what is already there: Kafka
    does so natively; for files, only files modified after the query's first
    start (recorded beside its ``checkpoint``) are read.  Files that vanish
    before they are read are skipped, not errors.  Micro-batches are bounded
    by ``max_files_per_trigger`` or else by ``max_bytes_per_trigger``.
    """
    if fmt == "kafka":
        opts = dict(options or {})
        opts.setdefault("startingOffsets", starting)
        opts.setdefault("failOnDataLoss", "false")
        return spark.readStream.format("kafka").options(**opts).load()
    reader = (spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
              .option("ignoreMissingFiles", "true").option("maxFileAge", MAX_FILE_AGE).options(**(options or {})))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    stream = reader.load(stream_path(spark, path))
    if starting == "latest":
        if not checkpoint:
            raise ValueError("starting='latest' on files needs the query's checkpoint folder")
        since = start_time(spark, checkpoint)
        stream = stream.where(F.col("_metadata.file_modification_time") > F.timestamp_micros(F.lit(since)))
    return stream.select(*MESSAGE_SCHEMA.fieldNames())
