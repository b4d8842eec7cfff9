"""Column functions on literal edge cases."""

import pytest
from pyspark.sql import functions as F

from userlens.functions.ages import age_bin_start, is_plain_age, read_age
from userlens.functions.ids import pseudonym, record_id
from userlens.functions.text import email_domain, subject_key
from userlens.operators.parse import with_parsed
from userlens.operators.projections import analytics_columns
from userlens.operators.quality import rejection_reasons

# Message values made up for the test: (value, full_name, adresse, email_domain, age, reasons).
CASES = [
    ('{"name":{"title":"Ms","first":"Zoë","last":"Roy"},"location":{"country":"New Zealand",'
     '"city":"Lower Hutt","postcode":5010},"email":"z@a.example","dob":{"age":34}}',
     "Zoë Roy", "New Zealand Lower Hutt 5010", "a.example", "34", ["missing_username"]),
    ('{"name":{"last":"Roy"},"location":{"country":"France","postcode":"01000"}}',
     "Roy", "France 01000", None, None, ["missing_username", "bad_email", "bad_age"]),
    ('{"name":{"first":"","last":"Roy"}}', " Roy", "", None, None,
     ["missing_username", "bad_email", "bad_age"]),
    ('{"email":"nobody"}', "", "", "nobody", None, ["missing_username", "bad_email", "bad_age"]),
    ('{"email":"a@b@Mail.Example"}', "", "", "Mail.Example", None, ["missing_username", "bad_email", "bad_age"]),
    ('{"email":"a@"}', "", "", "", None, ["missing_username", "bad_email", "bad_age"]),
    ('{"Email":"a@b.example","extra":1}', "", "", None, None, ["missing_username", "bad_email", "bad_age"]),
    ('{"name":"oops","email":"a@b.example"}', "", "", "b.example", None, ["malformed_json"]),
    ('{"email":"a@b.example","nat":', "", "", None, None, ["malformed_json"]),
    ('{"email":"a@b.example","login":{"username":"x"},"dob":{"age":3', "", "", None, None, ["malformed_json"]),
    ('[{"email":"a@b.example"}]', "", "", None, None, ["malformed_json"]),
    ("", "", "", None, None, ["empty_payload"]),
    (None, "", "", None, None, ["empty_payload"]),
    ('{"dob":{"age":41.5}}', "", "", None, "41.5", ["missing_username", "bad_email", "bad_age"]),
    ("   ", "", "", None, None, ["malformed_json"]),
    ('{"login":{"username":"u"},"email":"u@x.example","dob":{"age":"130"}}', "", "", "x.example", "130", []),
    ('{"login":{"username":"u"},"email":" u@x.example","dob":{"age":"-3"}}', "", "", "x.example", "-3", ["bad_age"]),
    ('{"login":{"username":"u"},"email":{"a":"u@x.example"},"dob":{"age":[34]}}', "", "", None, None,
     ["malformed_json"]),
    ('{"login":{"username":"u"},"email":"{u@x.example}","dob":{"age":"34"},"name":{"first":"[A]"}}',
     "[A]", "", "x.example}", "34", []),
]


def test_parse_project_and_validate(spark):
    rows = [(None if v is None else bytearray(v.encode("utf-8")), "t", 0, i) for i, (v, *_) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    out = with_parsed(df).select("offset", *analytics_columns(), rejection_reasons().alias("reasons"))
    got = {r.offset: r for r in out.collect()}
    for i, (_, full, addr, dom, age, reasons) in enumerate(CASES):
        r = got[i]
        assert (r.full_name, r.adresse, r.email_domain, r.age) == (full, addr, dom, age), i
        assert list(r.reasons) == reasons, i


def test_invalid_utf8_is_unreadable(spark):
    df = spark.createDataFrame([(bytearray(b'{"email":"a\xff@b.example"}'), "t", 0, 0)],
                               "value binary, topic string, partition int, offset bigint")
    r = with_parsed(df).select(F.col("_profile").isNull().alias("gone"), rejection_reasons().alias("why")).collect()[0]
    assert r.gone and list(r.why) == ["malformed_json"]


def test_hash_vectors(spark):
    got = spark.createDataFrame([(None,), ("",), ("abc",)], "s string").select(pseudonym(F.col("s")).alias("h")).collect()
    assert [r.h for r in got] == [
        None,
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
    ]


def test_record_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 1, 0), ("u", 0, 1)], "topic string, p int, o bigint")
    ids = [r.i for r in df.select(record_id(F.col("topic"), F.col("p"), F.col("o")).alias("i")).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3
    assert all(len(i) == 36 and [len(x) for x in i.split("-")] == [8, 4, 4, 4, 12] for i in ids)


@pytest.mark.parametrize("text,value", [
    ("34", 34), (" 41", 41), ("+7", 7), ("-3", -3), ("007", 7), ("2147483647", 2147483647),
    ("2147483648", None), ("41.5", None), ("unknown", None), ("", None), (None, None), ("1e2", None),
    ("4_1", None), ("\t12\n", 12),
])
def test_read_age(spark, text, value):
    r = spark.createDataFrame([(text,)], "a string").select(read_age(F.col("a")).alias("v")).collect()[0]
    assert r.v == value


def test_age_bins_and_plain_ages(spark):
    df = spark.createDataFrame([(-3,), (0,), (4,), (5,), (131,)], "a int")
    assert [r.b for r in df.select(age_bin_start(F.col("a"), 5).alias("b")).collect()] == [-5, 0, 0, 5, 130]
    df = spark.createDataFrame([("34",), ("130",), ("131",), ("-3",), ("41.5",), (None,), ("0",)], "a string")
    assert [r.ok for r in df.select(is_plain_age(F.col("a")).alias("ok")).collect()] == [
        True, True, False, False, False, False, True]


def test_domain_and_subject_key(spark):
    df = spark.createDataFrame([("a@b@C.example",), ("x",), ("a@",), (None,), ("  Mixed@Case.Example ",)], "e string")
    assert [r.d for r in df.select(email_domain(F.col("e")).alias("d")).collect()] == [
        "C.example", "x", "", None, "Case.Example "]
    df = spark.createDataFrame([("  ÉLODIE ",), ("bob",), (None,)], "u string")
    assert [r.k for r in df.select(subject_key(F.col("u")).alias("k")).collect()] == ["élodie", "bob", None]


def test_reasons_follow_the_declared_order(spark):
    from userlens.operators.quality import REASONS
    for *_, reasons in CASES:
        positions = [REASONS.index(r) for r in reasons]
        assert positions == sorted(positions)
