"""Table layouts, connector options and stream start positions."""

import os
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from userlens.operators import messages as M
from userlens.operators.offsets import outside_runs, run_blocks
from userlens.sinks.tables import BatchTable, RunningTotals, SeenOffsets, newest_per_key
from userlens.sinks.topic import kafka_options
from userlens.sources.tables import read_messages
from userlens.streaming.ingest import ProfileIngest, run_to_end
from userlens.streaming.source import kafka_source_options, read_message_stream

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_retried_batches_replace_their_write(spark, scratch):
    t = BatchTable(f"{scratch}/t", SCHEMA)
    assert t.read(spark).count() == t.newest(spark).count() == 0
    t.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    t.write_batch(spark.createDataFrame([("b", 2), ("c", 2)], SCHEMA), 1)
    t.write_batch(spark.createDataFrame([("b", 3)], SCHEMA), 1)
    assert t.batch_ids(spark) == [0, 1] and rows_of(t.read(spark)) == [("a", 1), ("b", 1), ("b", 3)]
    assert rows_of(newest_per_key(t.read_batches(spark), ["k"])) == [("a", 1), ("b", 3)]
    assert rows_of(t.newest(spark, before=1)) == [("a", 1), ("b", 1)]


def test_dropped_rows_leave_no_file(spark, scratch):
    t = BatchTable(f"{scratch}/t", SCHEMA)
    for i, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        t.write_batch(spark.createDataFrame(rows, SCHEMA), i)
    untouched = sorted(os.listdir(t.batch_path(2)))
    assert t.drop_rows(spark, lambda rows: rows.where("k != 'a'")) == [0, 1]
    assert rows_of(t.read(spark)) == [("b", 1), ("c", 3)] and t.batch_ids(spark) == [0, 1, 2]
    assert t.drop_rows(spark, lambda rows: rows.where("k != 'a'")) == []
    assert sorted(os.listdir(t.batch_path(2))) == untouched
    assert spark.read.option("recursiveFileLookup", "true").parquet(t.path).where("k = 'a'").count() == 0


def test_totals_add_each_batch_once(spark, scratch):
    t = RunningTotals(f"{scratch}/t", SCHEMA, {"v": F.sum})
    t.add(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    t.add(spark.createDataFrame([("a", 100)], SCHEMA), 1)
    assert rows_of(t.add(spark.createDataFrame([("a", 5), ("c", 2)], SCHEMA), 1)) == rows_of(t.read(spark)) == [("a", 6), ("b", 1), ("c", 2)]


def test_seen_offsets_stay_few(spark, scratch):
    """A topic of two partitions with one lost record takes three rows, however many records it has."""
    seen = SeenOffsets(f"{scratch}/s")
    records = lambda offsets, p: spark.createDataFrame([("t", p, o) for o in offsets], "topic string, partition int, offset long")
    first = records([*range(100), *range(101, 3000)], 0)
    seen.add(first, 0)
    second = records([*range(2000, 6000), 100_000], 0).unionByName(records(range(500), 1))
    assert seen.unseen(second, 1).count() == 3501
    seen.add(second, 1)
    assert seen.unseen(second, 1).count() == 3501 and seen.unseen(second, 2).count() == 0
    assert rows_of(seen.table.newest(spark)) == [("t", 0, 0, 99), ("t", 0, 101, 5999), ("t", 0, 100_000, 100_000), ("t", 1, 0, 499)]


def test_scattered_offsets_are_found_without_a_search(spark):
    """Every other offset of a partition read: each record meets one block of known offsets, not all runs."""
    topic = "topic string, partition int, first_offset long, last_offset long"
    runs = spark.range(-50_000, 50_000).selectExpr("'t' AS topic", "0 AS partition", "2 * id AS first_offset", "2 * id AS last_offset")
    runs = runs.unionByName(spark.createDataFrame([("t", 1, -70, 10**12), ("t", 1, 10**12 + 2, 10**12 + 2)], topic))
    assert run_blocks(runs).count() < 3200
    records = spark.range(-100_000, 100_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset").unionByName(
        spark.createDataFrame([("t", 1, o) for o in (-71, -70, 0, 10**11, 10**12, 10**12 + 1, 10**12 + 2, 10**12 + 3)] + [("u", 0, 2)],
                              "topic string, partition int, offset long"))
    left = outside_runs(records, runs)
    assert left.where("partition = 0 AND topic = 't'").selectExpr("count(*)", "count_if(offset % 2 = 0)").first()[:] == (100_000, 0)
    assert rows_of(left.where("partition = 1 OR topic = 'u'")) == [("t", 1, -71), ("t", 1, 10**12 + 1), ("t", 1, 10**12 + 3), ("u", 0, 2)]


def test_connector_options():
    src = kafka_source_options("broker:9092")
    assert src == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "user_profiles",
                   "startingOffsets": "earliest", "failOnDataLoss": "false",
                   "maxOffsetsPerTrigger": "20000000"}
    assert kafka_source_options("b:1", starting="latest")["startingOffsets"] == "latest"
    assert kafka_options("b:1", "user_profiles") == {"kafka.bootstrap.servers": "b:1", "topic": "user_profiles"}


def test_latest_start_skips_files_already_there(spark, scratch):
    msgs = read_messages(spark, data_dir("odd"))
    before = msgs.where(F.col("partition") < 3)
    after = msgs.where(F.col("partition") >= 3)
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    before.write.parquet(landing)
    job = ProfileIngest(f"{scratch}/tables", secure=False)
    run_to_end(job.start(read_message_stream(spark, landing, starting="latest", checkpoint=ckpt), ckpt))
    assert job.read_analytics(spark).count() == 0
    time.sleep(0.05)
    after.write.mode("append").parquet(landing)
    run_to_end(job.start(read_message_stream(spark, landing, starting="latest", checkpoint=ckpt), ckpt))
    got = sorted(r.id for r in job.read_analytics(spark).collect())
    assert got == sorted(r.id for r in M.analytics_profiles(after).collect())


def test_ingest_registers_catalog_tables(spark, scratch):
    folder = data_dir("odd")
    landing = f"{scratch}/landing"
    read_messages(spark, folder).repartition(3).write.parquet(landing)
    job = ProfileIngest(f"{scratch}/tables", namespace="user_keyspace_test")
    run_to_end(job.start(read_message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/ckpt"))
    assert spark.catalog.tableExists("user_keyspace_test.secure_profiles")
    read_messages(spark, folder).repartition(2).write.mode("append").parquet(landing)  # everything delivered again
    run_to_end(job.start(read_message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/ckpt"))
    by_name = spark.table("user_keyspace_test.analytics_profiles")
    assert by_name.count() == job.read_analytics(spark).count() == M.analytics_profiles(read_messages(spark, folder)).count()


def test_external_writers_receive_each_batch(spark, scratch):
    from userlens.sinks.connectors import cassandra_table_ddl, mongodb_options
    folder = data_dir("odd")
    landing = f"{scratch}/landing"
    read_messages(spark, folder).repartition(3).write.parquet(landing)
    seen = []

    def stand_in(batch, batch_id):
        seen.append(batch_id)
        batch.write.mode("overwrite").parquet(f"{scratch}/ext/batch_id={batch_id}")

    job = ProfileIngest(f"{scratch}/tables", analytics=False, secure_writer=stand_in)
    run_to_end(job.start(read_message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/ckpt"))
    assert seen == sorted(seen) and len(seen) >= 2
    stored = spark.read.parquet(f"{scratch}/ext").dropDuplicates(["id"])
    assert stored.count() == M.secure_profiles(read_messages(spark, folder)).count()
    ddl = cassandra_table_ddl("user_keyspace", "user_profiles", ["id", "gender"])
    assert ddl[1] == "CREATE TABLE IF NOT EXISTS user_keyspace.user_profiles (id TEXT PRIMARY KEY, gender TEXT)"
    assert mongodb_options("mongodb://h", "db", "c")["operationType"] == "replace"


def test_bytes_bound_splits_micro_batches(spark, scratch):
    landing = f"{scratch}/landing"
    read_messages(spark, data_dir("odd")).repartition(4).write.parquet(landing)
    job = ProfileIngest(f"{scratch}/tables", secure=False)
    run_to_end(job.start(read_message_stream(spark, landing, max_bytes_per_trigger=1), f"{scratch}/ckpt"))
    assert len(job.analytics.batch_ids(spark)) == 4


def test_rekeyed_messages_keep_equal_keys_together(spark, scratch):
    from userlens.sinks.topic import publish
    msgs = M.rekey_messages(read_messages(spark, data_dir("odd")))
    spread = [F.col("source_partition"), F.col("source_offset")]
    out = msgs.select("key", "value", F.lit("user_profiles").alias("topic"),
                      M.target_partition(F.col("key"), spread, 6).alias("partition"))
    publish(out, path=f"{scratch}/topic", partitions=6)
    back = spark.read.parquet(f"{scratch}/topic").withColumn("file", F.input_file_name())
    per_key = back.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("partition").alias("p"), F.countDistinct("file").alias("f"))
    assert per_key.where((F.col("p") > 1) | (F.col("f") > 1)).count() == 0
    assert back.count() == msgs.count()
    assert back.where(F.col("key").isNull()).select("partition").distinct().count() > 1
