"""Consumer: the topic into the keyed secure table and the analytics collection.

One streaming query parses each record once and fans it out inside
``foreachBatch``.  Each table gets the batch as a partition of its own, so a
retried micro-batch replaces its partial writes.  Records delivered again in
later batches are left out, and ids are fixed by a record's position: every
table holds each record once, and both carry the same id set.
Optional stages: validation with a quarantine table, per-batch metrics, report
counts, erasure filtering and a console preview.  ``erase`` takes people out
of everything that is stored and keeps them out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from userlens.functions.ids import record_id
from userlens.operators.messages import HASHED
from userlens.operators.parse import with_parsed
from userlens.operators.privacy import erase_subjects, subject_keys, without_blocked
from userlens.operators.projections import profile_fields
from userlens.operators.quality import rejection_reasons
from userlens.operators.report_counts import COUNT_SCHEMA, COUNT_TOTALS, report_counts
from userlens.schemas import (ANALYTICS_COLUMNS, ANALYTICS_SCHEMA, POSITION, QUARANTINE_SCHEMA,
                              SECURE_COLUMNS, SECURE_SCHEMA)
from userlens.sinks.connectors import Writer
from userlens.sinks.tables import BATCH_COL, BatchTable, RunningTotals, SeenOffsets

BLOCKED_SCHEMA = T.StructType([T.StructField("subject_hash", T.StringType())])
BATCH_METRICS_SCHEMA = T.StructType([T.StructField(c, T.LongType())
                                     for c in ("batch_id", "rows_read", "accepted", "rejected")])


def trigger_options(trigger: str | None) -> dict:
    """``None`` drains what is there and stops; otherwise a processing-time interval."""
    return {"availableNow": True} if trigger is None else {"processingTime": trigger}


class ProfileIngest:
    """The ingest job's sinks and its per-micro-batch logic.

    ``out`` holds the tables; keep it with one checkpoint, since batch ids
    restart with a new checkpoint.  With ``namespace``, the secure and
    analytics tables are also created in the session catalog if absent
    (``namespace.secure_profiles``, ``namespace.analytics_profiles``).
    ``secure_writer`` and ``analytics_writer`` (see ``sinks.connectors``)
    send the tables to external stores instead of Parquet tables.  With
    ``reports``, the counts behind the dashboard's reports are kept current.
    """

    def __init__(self, out: str, secure: bool = True, analytics: bool = True,
                 validate: bool = False, metrics: bool = False,
                 erasure_requests: Callable[[SparkSession], DataFrame] | None = None,
                 console_rows: int = 0,
                 namespace: str | None = None, reports: bool = False,
                 secure_writer: Writer | None = None, analytics_writer: Writer | None = None):
        self.out = out.rstrip("/")
        self.write_secure = secure
        self.write_analytics = analytics
        self.validate = validate
        self.metrics = metrics
        self.erasure_requests = erasure_requests
        self.console_rows = console_rows
        self.reports = reports
        self.secure_writer = secure_writer
        self.analytics_writer = analytics_writer
        name = (lambda t: f"{namespace}.{t}") if namespace else (lambda t: None)
        self.secure = BatchTable(f"{self.out}/secure_profiles", SECURE_SCHEMA, name("secure_profiles"))
        self.analytics = BatchTable(f"{self.out}/analytics_profiles", ANALYTICS_SCHEMA, name("analytics_profiles"))
        self.quarantine = BatchTable(f"{self.out}/quarantine", QUARANTINE_SCHEMA)
        self.batch_metrics = BatchTable(f"{self.out}/metrics", BATCH_METRICS_SCHEMA)
        self.preview = BatchTable(f"{self.out}/console_preview", SECURE_SCHEMA)
        self.report_counts = RunningTotals(f"{self.out}/report_counts", COUNT_SCHEMA, COUNT_TOTALS)
        self.seen = SeenOffsets(f"{self.out}/seen_offsets")
        self.blocked = BatchTable(f"{self.out}/erased_people", BLOCKED_SCHEMA)

    # -- per micro-batch -------------------------------------------------
    def records(self, batch: DataFrame, batch_id: int, observation: Observation | None = None) -> DataFrame:
        """Parse once, tag, derive the columns of the tables written, one row per new position.

        With an ``observation``, rows read, accepted and rejected are counted
        in the same pass, before copies are removed (replays count again).
        """
        fields = profile_fields()
        parsed = with_parsed(batch)
        extra = []
        if self.validate or observation is not None:
            parsed = parsed.withColumn("reasons", rejection_reasons()) \
                           .withColumn("valid", F.size("reasons") == 0)
            extra = ["reasons", "valid"]
        if observation is not None:
            parsed = parsed.observe(observation, F.count(F.lit(1)).alias("rows_read"),
                                    F.count(F.when(F.col("valid"), 1)).alias("accepted"),
                                    F.count(F.when(~F.col("valid"), 1)).alias("rejected"))
        wanted = []
        if self.write_secure or self.console_rows:
            wanted += SECURE_COLUMNS
        if self.write_analytics or self.reports or self.erasure_requests is not None:
            wanted += ANALYTICS_COLUMNS
        names = [c for c in dict.fromkeys(wanted) if c != "id"]
        # Pseudonyms cross the de-duplication shuffle as 32-byte digests.
        rows = parsed.select(*POSITION, "timestamp", *extra,
                             *[(F.unhex(fields[c]) if c in HASHED else fields[c]).alias(c) for c in names])
        rows = self.seen.unseen(rows, batch_id).dropDuplicates(POSITION)
        return (rows.select(*[F.lower(F.hex(c)).alias(c) if c in HASHED else F.col(c) for c in rows.columns])
                .withColumn("id", record_id(F.col("topic"), F.col("partition"), F.col("offset"))))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch: metrics, quarantine, erasure, then each table's write."""
        observation = Observation(f"ingest_metrics_{batch_id}") if self.metrics else None
        rows = self.records(batch, batch_id, observation).persist()  # all writes share one parse and de-duplication
        try:
            if observation is not None:
                rows.count()  # materialises the cache and the observed counts in one pass
                self.write_metrics(batch.sparkSession, observation.get, batch_id)
            accepted = rows
            if self.validate:
                self.quarantine.write_batch(
                    rows.where(~F.col("valid")).select(*QUARANTINE_SCHEMA.fieldNames()), batch_id)
                accepted = rows.where(F.col("valid"))
            if self.erasure_requests is not None:
                # Quarantine rows carry no personal data; erasure applies to the profile tables.
                accepted = erase_subjects(accepted, self.erasure_requests(batch.sparkSession))
            if self.blocked.batch_ids(batch.sparkSession):
                accepted = without_blocked(accepted, self.blocked.read(batch.sparkSession))
            if self.write_secure:
                self.write_secure_batch(accepted.select(*SECURE_COLUMNS), batch_id)
            if self.write_analytics:
                self.write_analytics_batch(accepted.select(*ANALYTICS_COLUMNS), batch_id)
            if self.console_rows:
                shown = accepted.select(*SECURE_COLUMNS)
                shown.show(self.console_rows, truncate=False)
                self.preview.write_batch(shown, batch_id)
            if self.reports:
                self.report_counts.add(report_counts(accepted), batch_id)
            self.seen.add(rows, batch_id)
        finally:
            rows.unpersist()

    def write_secure_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.secure_writer is not None:
            self.secure_writer(rows, batch_id)
        else:
            self.secure.write_batch(rows, batch_id)

    def write_analytics_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.analytics_writer is not None:
            self.analytics_writer(rows, batch_id)
        else:
            self.analytics.write_batch(rows, batch_id)

    def write_metrics(self, spark: SparkSession, counts: dict, batch_id: int) -> None:
        """Store this batch's rows read, accepted and rejected as one row."""
        row = [(int(batch_id), int(counts.get("rows_read", 0)), int(counts.get("accepted", 0)),
                int(counts.get("rejected", 0)))]
        self.batch_metrics.write_batch(spark.createDataFrame(row, BATCH_METRICS_SCHEMA), batch_id)

    # -- erasure ---------------------------------------------------------
    def erase(self, spark: SparkSession, requests: DataFrame) -> None:
        """Take the people named in erasure requests out of everything stored, and keep them out.

        First they join a lasting list, as hashes of their usernames, which
        every later batch is checked against.  Then the batches that hold
        their rows are rewritten, and the report counts are made anew from the
        rows that stay.  Erasing again, or after a failure, ends the same.
        The stream must not write at the same time.
        """
        subjects = subject_keys(requests).select(F.sha2("subject", 256).alias("subject_hash"))
        new = subjects.join(self.blocked.read(spark), "subject_hash", "left_anti")
        if not new.isEmpty():
            self.blocked.write_batch(new, max(self.blocked.batch_ids(spark), default=-1) + 1)
        blocked = self.blocked.read(spark)
        for table in (self.secure, self.analytics, self.preview):
            table.drop_rows(spark, lambda rows: without_blocked(rows, blocked))
        if self.reports:
            # A retry of the newest batch would start from the counts of the one before.
            for batch_id in self.report_counts.table.batch_ids(spark)[-2:]:
                rows = self.analytics.read_batches(spark).where(F.col(BATCH_COL) <= batch_id)
                self.report_counts.table.write_batch(report_counts(rows), batch_id)

    # -- running ---------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str, trigger: str | None = None,
              name: str | None = None) -> StreamingQuery:
        """Start the streaming query; ``trigger=None`` drains what is there and stops."""
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
        if name:
            writer = writer.queryName(name)
        return writer.start()

    # -- reading the stored tables ----------------------------------------
    def read_secure(self, spark: SparkSession) -> DataFrame:
        """The secure table, one row per id."""
        return self.secure.read(spark)

    def read_analytics(self, spark: SparkSession) -> DataFrame:
        """The analytics collection, one row per id."""
        return self.analytics.read(spark)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """The quarantine table: one row per rejected position."""
        return self.quarantine.read(spark)

    def read_metrics(self, spark: SparkSession) -> DataFrame:
        """One metrics row per micro-batch (a retried batch is stored once)."""
        return self.batch_metrics.read(spark)

    def read_preview(self, spark: SparkSession) -> DataFrame:
        return self.preview.read(spark)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query; errors stop the job and propagate."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
