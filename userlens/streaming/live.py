"""Live views of the topic: people seen, hourly volume, top domains, reports.

Each micro-batch is reduced to counts, which are added to those stored so
far.  Records delivered again are told apart by the runs of offsets already
read, so no record leaves anything behind but its place in such a run: a
topic of any length needs a few rows per partition, not one per record.  Late
rows, hours or days behind, count like any others.  A retried batch starts
from the state before it and writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from userlens.functions.text import email_domain
from userlens.operators.parse import distinct_records, leaf, with_parsed
from userlens.operators.report_counts import CHART_SCHEMA, COUNT_SCHEMA, COUNT_TOTALS, charts, report_counts
from userlens.schemas import POSITION
from userlens.sinks.tables import BatchTable, RunningTotals, SeenOffsets
from userlens.streaming.ingest import trigger_options

REGISTRY_SCHEMA = T.StructType([T.StructField("login_uuid", T.StringType()),
                                T.StructField("first_seen", T.TimestampType()),
                                T.StructField("record_count", T.LongType())])
WINDOW_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("row_count", T.LongType())])
DOMAIN_SCHEMA = T.StructType([T.StructField("email_domain", T.StringType()),
                              T.StructField("user_count", T.LongType())])


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def start_counts(stream: DataFrame, out: str, checkpoint: str, trigger: str | None, columns: list, leaves: list[str],
                 store: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand the given columns of each batch's new records to ``store``, every record once.

    ``leaves`` names the parsed leaves that the columns read, to prune the parse.
    """
    seen = SeenOffsets(f"{out}/seen_offsets")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_parsed(seen.unseen(batch, batch_id), leaves=leaves).select(*POSITION, *columns)
        rows = distinct_records(rows).persist()
        try:
            store(rows, batch_id)
            seen.add(rows, batch_id)
        finally:
            rows.unpersist()

    return _start(stream, handle, checkpoint, trigger)


def start_user_registry(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> tuple[StreamingQuery, BatchTable]:
    """Per batch, the people it holds with their first broker time and their records (see ``user_registry``)."""
    table = BatchTable(f"{out}/user_registry", REGISTRY_SCHEMA)

    def store(rows: DataFrame, batch_id: int) -> None:
        people = rows.where(F.col("login_uuid").isNotNull()).groupBy("login_uuid")
        table.write_batch(people.agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("record_count")), batch_id)

    columns = ["timestamp", leaf("login.uuid").alias("login_uuid")]
    return start_counts(stream, out, checkpoint, trigger, columns, ["login.uuid"], store), table


def user_registry(spark: SparkSession, table: BatchTable) -> DataFrame:
    """One row per person seen so far: first broker time and distinct records."""
    return table.read(spark).groupBy("login_uuid").agg(
        F.min("first_seen").alias("first_seen"), F.sum("record_count").alias("record_count"))


def start_volume_windows(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> tuple[StreamingQuery, RunningTotals]:
    """Rows delivered per UTC hour of broker time, replays and late rows included."""
    totals = RunningTotals(f"{out}/volume_windows", WINDOW_SCHEMA, {"row_count": F.sum})

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = batch.where(F.col("timestamp").isNotNull()).groupBy(F.window("timestamp", "1 hour").alias("w"))
        totals.add(hours.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count"), batch_id)

    return _start(stream, handle, checkpoint, trigger), totals


def start_top_domains(stream: DataFrame, out: str, checkpoint: str, k: int = 10,
                      trigger: str | None = None) -> tuple[StreamingQuery, BatchTable]:
    """The k most common email domains over all distinct records so far, stored anew with each batch."""
    totals = RunningTotals(f"{out}/domain_counts", DOMAIN_SCHEMA, {"user_count": F.sum})
    top = BatchTable(f"{out}/top_email_domains", DOMAIN_SCHEMA)

    def store(rows: DataFrame, batch_id: int) -> None:
        counts = rows.where(F.col("email_domain").isNotNull()).groupBy("email_domain").agg(F.count(F.lit(1)).alias("user_count"))
        top.write_batch(totals.add(counts, batch_id).orderBy(F.desc("user_count"), F.asc("email_domain")).limit(k), batch_id)

    return start_counts(stream, out, checkpoint, trigger, [email_domain(leaf("email")).alias("email_domain")], ["email"], store), top


def start_live_reports(stream: DataFrame, countries: DataFrame, out: str, checkpoint: str,
                       width: int = 5, trigger: str | None = None) -> tuple[StreamingQuery, BatchTable]:
    """Keep the dashboard's charts current: each batch adds its counts and stores the charts anew."""
    totals = RunningTotals(f"{out}/report_counts", COUNT_SCHEMA, COUNT_TOTALS)
    reports = BatchTable(f"{out}/reports", CHART_SCHEMA)

    def store(rows: DataFrame, batch_id: int) -> None:
        reports.write_batch(charts(totals.add(report_counts(rows, width), batch_id), countries, width), batch_id)

    columns = [leaf("nat").alias("nationality"), leaf("gender").alias("gender"), email_domain(leaf("email")).alias("email_domain"),
               leaf("location.country").alias("country"), leaf("dob.age").alias("age")]
    leaves = ["nat", "gender", "email", "location.country", "dob.age"]
    return start_counts(stream, out, checkpoint, trigger, columns, leaves, store), reports
