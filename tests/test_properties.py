"""Property tests over generated records (all values made up for the test)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import bruteforce as B
from tests.conftest import as_bag
from userlens.functions.crypto import aes_key, decrypt_text, encrypt_text
from userlens.operators import messages as M
from userlens.operators import quality as Q
from userlens.operators import reports as R
from userlens.schemas import LEAF_COLUMNS, MESSAGE_SCHEMA

text = st.one_of(st.none(), st.sampled_from(["", " ", "MV", "mv", "x@y.example", "a@", "no-at", "41.5", "34",
                                             "Zoë", "Zoë", "unknown", "-3"]), st.text(max_size=6))
leaf = st.one_of(text, st.integers(-5, 300), st.sampled_from([41.5, 30.0, {"a": 1}, [1, "x"], "{not json}"]))
obj = st.one_of(st.none(), st.dictionaries(st.sampled_from(["title", "first", "last", "country", "city",
                                                            "postcode", "uuid", "username", "date", "age"]),
                                           leaf, max_size=4), text)
profile = st.fixed_dictionaries({}, optional={
    "gender": leaf, "name": obj, "location": obj, "email": leaf, "login": obj, "dob": obj,
    "phone": leaf, "cell": leaf, "nat": leaf, "Email": leaf, "extra": leaf})


def encode(p, how):
    body = json.dumps(p, ensure_ascii=how == 0)
    if how == 2:
        return body[: max(1, len(body) // 2)].encode()
    if how == 3:
        return json.dumps([p]).encode()
    return body.encode()


records = st.lists(st.tuples(profile, st.integers(0, 4)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, recs):
    rows = []
    for i, (p, how) in enumerate(recs):
        value = None if how == 4 else bytearray(encode(p, how))
        rows.append((None, value, "t", i % 3, i, None, 0))
        if i % 5 == 0:
            rows.append((None, value, "t", i % 3, i, None, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@SETTINGS
@given(recs=records)
def test_parse_matches_plain_reading(spark, recs):
    df = frame(spark, recs)
    got = {(r.partition, r.offset): tuple(r[c] for c in LEAF_COLUMNS) for r in M.parse_profiles(df).collect()}
    for i, (p, how) in enumerate(recs):
        value = None if how == 4 else encode(p, how)
        obj, _ = B.load_object(value)
        want = B.leaves(obj)[0]
        assert got[(i % 3, i)] == tuple(want[c] for c in LEAF_COLUMNS)


@SETTINGS
@given(recs=records)
def test_counts_are_whole_and_partition_free(spark, recs):
    df = frame(spark, recs)
    tagged = Q.with_validation(df)
    c = Q.validation_counts(tagged).collect()[0]
    assert c.accepted + c.rejected == c.rows_read == df.count()
    rows = M.analytics_profiles(df)
    counts = R.nationality_gender_counts(rows).collect()
    both = rows.where(F.col("nationality").isNotNull() & F.col("gender").isNotNull()).count()
    assert sum(r.user_count for r in counts) == both
    again = R.nationality_gender_counts(M.analytics_profiles(df.repartition(7)))
    assert as_bag(again.collect()) == as_bag(counts)
    assert as_bag(M.secure_profiles(df.repartition(1)).collect()) == as_bag(M.secure_profiles(df).collect())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=20),
       key=st.binary(min_size=16, max_size=16))
def test_decrypt_undoes_encrypt(spark, values, key):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    key = aes_key(spark, key)
    out = df.select("s", decrypt_text(encrypt_text(F.col("s"), key), key).alias("back")).collect()
    assert all(r.s == r.back for r in out)


key = st.one_of(st.none(), st.sampled_from(["", "a", "b", "c", "d", "e"]))
