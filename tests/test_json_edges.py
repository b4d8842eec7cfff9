"""Texts that are almost JSON, and numbers whose text must survive; all made up for these tests."""

import os
import time

import pytest
from pyspark.sql import functions as F

from userlens.functions.ages import is_plain_age
from userlens.functions.profile_json import is_one_object
from userlens.operators.parse import leaf, with_parsed
from userlens.schemas import MESSAGE_SCHEMA
from userlens.streaming.source import read_message_stream


def test_only_one_whole_object_counts(spark):
    good = ['{"a":1}', ' {"a":"it\'s"} ', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', "{'a':1}", '{"a":1', "[{}]", "7", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(is_one_object(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize("number", ["12345678.5", "1.10", "1e3", "34", "-0.50", '"41.5"'])
def test_numbers_keep_their_text(spark, number):
    text = '{"dob":{"age":%s},"registered":{"age":7}}' % number
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    assert with_parsed(df).select(leaf("dob.age")).first()[0] == number.strip('"')


def test_age_with_a_line_break_is_not_plain(spark):
    df = spark.createDataFrame([("34\n",), ("34",)], "a string")
    assert [r[0] for r in df.select(is_plain_age(F.col("a"))).collect()] == [False, True]


def test_old_files_and_start_times_lose_nothing(spark, scratch, monkeypatch):
    """A file that lands late with an old modification time is read, and so is one after a "latest" start."""
    row = (None, None, "user_profiles", 0, 1, None, 0)

    def land(name, offset, age=0):
        spark.createDataFrame([(*row[:4], offset, *row[5:])], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{name}-made")
        part = next(f for f in os.listdir(f"{scratch}/{name}-made") if f.startswith("part"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.utime(f"{scratch}/{name}-made/{part}", (time.time() - age,) * 2)
        os.rename(f"{scratch}/{name}-made/{part}", f"{scratch}/in/{name}.parquet")

    def drain(starting):
        stream = read_message_stream(spark, f"{scratch}/in", starting=starting, checkpoint=f"{scratch}/{starting}")
        query = stream.writeStream.option("checkpointLocation", f"{scratch}/{starting}").trigger(availableNow=True)
        query.start(f"{scratch}/out-{starting}", format="parquet").awaitTermination()
        return sorted(r.offset for r in spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out-{starting}").collect())

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        land("first", 1)
        assert drain("earliest") == [1]
        assert drain("latest") == []
        time.sleep(1.1)
        land("late", 2, age=10 * 86400)
        land("new", 3)
        assert drain("earliest") == [1, 2, 3]
        assert drain("latest") == [3]
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("age, text", [('"41.5"', "41.5"), ("41.5", "41.5"), ("41.50", "41.50")])
def test_a_number_in_another_object_changes_nothing(spark, age, text):
    for body in ('{"registered":{"age":41.50},"dob":{"age":%s}}', '{"dob":{"age":%s},"registered":{"age":41.50}}'):
        df = spark.createDataFrame([(bytearray((body % age).encode()),)], "value binary")
        assert with_parsed(df).select(leaf("dob.age")).first()[0] == text
