"""Requests of data subjects, keyed pseudonyms and secrets outside plans; all people and keys are made up for these tests."""

import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from userlens.functions.result_text import result_spans
from userlens.operators.privacy import encrypt_columns, erase_from_responses, strengthen_pseudonyms, subject_data
from userlens.plans.privacy import strengthen_stored_pseudonyms
from userlens.schemas import DOCUMENT_SCHEMA, ERASURE_SCHEMA, MESSAGE_SCHEMA, RESPONSE_SCHEMA, SECURE_COLUMNS, SECURE_SCHEMA
from userlens.sinks.tables import BatchTable

ANN = '{"login": {"username": "Ann ", "uuid": "u1"}, "n": 1.2345678901234567890123, "deep": [{"results": []}]}'
BOB = '{"login":{"username":"bob","uuid":"u2"},"text":"]}, \\"results\\": [ é"}'
BODIES = {
    1: f'{{"info": {{"results": [1]}}, "results" : [ {BOB} , {ANN},{ANN} ], "big": 123456789012345678901234567890.10}}',
    2: f'{{"results": [{BOB}]}}', 3: '{"results": []}', 4: None, 5: "", 6: '{"results": [', 7: '{"error": "down"}', 8: f'[{ANN}]',
    9: f'{{"results": [null, 7, {ANN}]}}'}
KEY = bytes(range(100, 132))


def requests(spark):
    return spark.createDataFrame([(1, " ANN", None), (2, "ann", None), (3, None, None), (4, "nobody", None)], ERASURE_SCHEMA)


def responses(spark):
    return spark.createDataFrame([(i, 200 if i % 2 else 500, b, None) for i, b in BODIES.items()], RESPONSE_SCHEMA)


def test_results_are_found_in_any_layout():
    assert [BODIES[1][a:b] for a, b in result_spans(BODIES[1])] == [BOB, ANN, ANN]
    assert result_spans(' { } ') == [] and result_spans('{"results": null}') == []
    assert result_spans('{"a":' + "9" * 5000 + ',"results":[ ]}') == []


def test_erased_people_leave_landed_responses(spark):
    once = erase_from_responses(responses(spark), requests(spark))
    got = {r.response_id: (r.body, r.removed_profiles) for r in once.collect()}
    want = {i: (b, None) for i, b in BODIES.items()} | {2: (BODIES[2], 0), 3: (BODIES[3], 0)}
    want |= {i: (BODIES[i].replace(ANN, "{}"), BODIES[i].count(ANN)) for i in (1, 9)}
    assert got == want
    again = erase_from_responses(once.drop("removed_profiles"), requests(spark))
    assert {r.response_id: r.body for r in again.collect()} == {i: b for i, (b, _) in want.items()}
    assert all(not r.removed_profiles for r in again.collect())
    assert erase_from_responses(responses(spark).limit(0), requests(spark).limit(0)).count() == 0


def test_everything_held_under_a_username(spark):
    records = [(None, v.encode(), "t", 0, o, None, 0) for o, v in enumerate([ANN, BOB, "[]", ANN])]
    messages = spark.createDataFrame([*records, records[0]], MESSAGE_SCHEMA)
    docs = [("d1", None, None, "A", "x", None, "ANN", "4", None, None), ("d2", *[None] * 9)]
    held = subject_data(responses(spark), messages, spark.createDataFrame(docs, DOCUMENT_SCHEMA), requests(spark)).collect()
    one = {("response", "1/1", "u1", ANN), ("response", "1/2", "u1", ANN), ("response", "9/2", "u1", ANN),
           ("message", "t/0/0", "u1", ANN), ("message", "t/0/3", "u1", ANN),
           ("document", "d1", None, json.dumps(dict(zip(DOCUMENT_SCHEMA.fieldNames(), docs[0])), separators=(",", ":")))}
    assert sorted(map(repr, map(tuple, held))) == sorted(repr((i, *row)) for i in (1, 2) for row in one)


def secure_rows(spark, plain):
    hashed = [None if p is None else hashlib.sha256(p.encode()).hexdigest() for p in plain]
    return spark.createDataFrame([(str(i), h) for i, h in enumerate(hashed)], "id string, h string").select(
        *[F.col("id") if c == "id" else F.col("h").alias(c) if c in ("email", "phone", "cell") else F.lit("x").alias(c) for c in SECURE_COLUMNS])


def keyed(plain):
    return None if plain is None else hmac.new(KEY, hashlib.sha256(plain.encode()).hexdigest().encode(), hashlib.sha256).hexdigest()


def test_hashes_are_keyed_once_even_if_a_run_breaks_off(spark, scratch, monkeypatch):
    plain = ["a@b.example", "a@b.example", "", None]
    table = BatchTable(f"{scratch}/secure", SECURE_SCHEMA)
    table.write_batch(secure_rows(spark, plain), 0)
    table.write_batch(secure_rows(spark, plain[:1]), 1)
    want = sorted([str(keyed(p)) for p in [*plain, plain[0]]])
    # The first run stops after its new rows are complete, with the table already half replaced.
    with monkeypatch.context() as broken:
        broken.setattr(BatchTable, "read_batches", lambda self, s, read=BatchTable.read_batches: read(self, s) if self is table else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            strengthen_stored_pseudonyms(spark, table, KEY, f"{scratch}/keyed")
    table.write_batch(strengthen_pseudonyms(secure_rows(spark, plain), KEY), 0)
    rows = strengthen_stored_pseudonyms(spark, table, KEY, f"{scratch}/keyed").collect()
    for column in ("email", "phone", "cell"):
        assert sorted(str(r[column]) for r in rows) == want
    assert {r.username for r in rows} == {"x"} and table.batch_ids(spark) == [0, 1]


def test_keys_stand_in_no_plan(spark):
    rows = secure_rows(spark, ["a", "b"])
    for df in (encrypt_columns(rows, KEY, ["email"]), strengthen_pseudonyms(rows, KEY)):
        df.collect()
        plan = df._jdf.queryExecution().toString().lower()
        pads = [bytes(b ^ pad for b in KEY) for pad in (0, 0x36, 0x5C)]
        assert not any(p.hex() in plan or str(list(p))[1:-1] in plan for p in pads)
