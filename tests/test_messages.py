"""Topic jobs checked against the plain-Python statements in ``bruteforce``."""

import collections
import json

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir
from userlens.plans import messages as jobs
from userlens.schemas import LEAF_COLUMNS

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_profiles_matches_plain_reading(spark, scale):
    folder = data_dir(scale)
    got = {(r.topic, r.partition, r.offset): tuple(r[c] for c in LEAF_COLUMNS)
           for r in jobs.parse_profiles(spark, folder).collect()}
    want = {pos: tuple(lv[c] for c in LEAF_COLUMNS) for pos, lv in B.parse_all(folder).items()}
    assert got.keys() == want.keys()
    diff = [p for p in want if got[p] != want[p]]
    assert not diff, [(got[p], want[p]) for p in diff[:3]]


@pytest.mark.parametrize("scale", SCALES)
def test_secure_and_analytics_rows(spark, scale):
    folder = data_dir(scale)
    parsed = B.parse_all(folder)
    secure = jobs.secure_profiles(spark, folder).collect()
    analytics = jobs.analytics_profiles(spark, folder).collect()
    assert sorted((tuple(r)[1:] for r in secure), key=repr) == sorted((B.secure_row(lv) for lv in parsed.values()), key=repr)
    assert sorted((tuple(r)[:-1] for r in analytics), key=repr) == sorted((B.analytics_row(lv) for lv in parsed.values()), key=repr)
    ids = [r.id for r in secure]
    assert len(set(ids)) == len(ids) == len(parsed)
    assert {r.id for r in analytics} == set(ids)
    assert all(len(i) == 36 and i == i.lower() and i.count("-") == 4 for i in ids)


@pytest.mark.parametrize("scale", SCALES)
def test_validation_reasons(spark, scale):
    folder = data_dir(scale)
    want = {pos: B.reasons(r["value"]) for pos, r in B.distinct_messages(folder).items()}
    got = {(r.topic, r.partition, r.offset): (r.valid, list(r.reasons))
           for r in jobs.validate_profiles(spark, folder).collect()}
    assert got.keys() == want.keys()
    bad = [p for p in want if got[p] != (not want[p], want[p])]
    assert not bad, [(got[p], want[p]) for p in bad[:5]]


def test_metrics_and_quarantine(spark):
    folder = data_dir("sf0.01")
    all_rows = B.rows(folder, "profile_messages")
    flags = [not B.reasons(r["value"]) for r in all_rows]
    m = jobs.ingest_metrics(spark, folder).collect()[0]
    assert (m.rows_read, m.accepted, m.rejected) == (len(all_rows), sum(flags), len(flags) - sum(flags))
    q = jobs.quarantine_rejects(spark, folder)
    assert set(q.columns) == {"topic", "partition", "offset", "timestamp", "reasons"}
    want = {pos for pos, r in B.distinct_messages(folder).items() if B.reasons(r["value"])}
    assert {(r.topic, r.partition, r.offset) for r in q.collect()} == want


def test_field_completeness(spark):
    folder = data_dir("sf0.01")
    parsed = B.parse_all(folder)
    got = {r.field: (r.total, r.null_count, r.empty_count)
           for r in jobs.field_completeness(spark, folder).collect()}
    for c in LEAF_COLUMNS:
        vals = [lv[c] for lv in parsed.values()]
        assert got[c] == (len(vals), sum(v is None for v in vals), sum(v == "" for v in vals))


def test_key_distribution_and_people(spark):
    folder = data_dir("sf0.01")
    msgs = B.distinct_messages(folder)
    keys = collections.defaultdict(set)
    for (t, p, o), r in msgs.items():
        keys[r["key"]].add((t, p, o))
    got = {r.key if r.key is None else bytes(r.key): (r.record_count, r.partition_count)
           for r in jobs.message_key_distribution(spark, folder).collect()}
    want = {k: (len(v), len({p for _, p, _ in v})) for k, v in keys.items()}
    assert got == want
    parsed = B.parse_all(folder)
    people = collections.defaultdict(list)
    for pos, lv in parsed.items():
        if lv["login_uuid"] is not None:
            people[lv["login_uuid"]].append((msgs[pos]["timestamp"], pos[1], pos[2], lv))
    got = {r.login_uuid: r for r in jobs.latest_profile_per_user(spark, folder).collect()}
    assert got.keys() == people.keys()
    for u, recs in people.items():
        ts, _, _, lv = max(recs, key=lambda x: x[:3])
        row = got[u]
        assert row.record_count == len(recs)
        assert (row.gender, row.full_name, row.adresse, row.email_domain, row.username, row.age,
                row.nationality, row.country) == B.analytics_row(lv)
        assert row.last_seen.replace(tzinfo=None) == ts.replace(tzinfo=None)


def test_distinct_users_and_estimates(spark):
    folder = data_dir("sf0.01")
    by_nat = collections.defaultdict(set)
    for lv in B.parse_all(folder).values():
        if lv["nat"] is not None and lv["login_uuid"] is not None:
            by_nat[lv["nat"]].add(lv["login_uuid"])
    exact = {k: len(v) for k, v in by_nat.items()}
    assert {r.nationality: r.distinct_users
            for r in jobs.distinct_users_by_nationality(spark, folder).collect()} == exact
    approx = {r.nationality: r.distinct_users
              for r in jobs.approx_distinct_users_by_nationality(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (2 if v < 40 else 0.05 * v)
    total = len({lv["login_uuid"] for lv in B.parse_all(folder).values() if lv["login_uuid"] is not None})
    est = jobs.approx_distinct_users(spark, folder).collect()[0].distinct_users
    assert abs(est - total) <= 0.05 * total


def test_serialize_round_trip(spark):
    folder = data_dir("odd")
    parsed = B.parse_all(folder)
    out = jobs.serialize_profiles(spark, folder).collect()
    objects = {pos for pos, r in B.distinct_messages(folder).items() if B.load_object(r["value"])[0] is not None}
    assert {(r.topic, r.partition, r.offset) for r in out} == objects
    for r in out:
        again, _ = B.leaves(json.loads(bytes(r.value).decode("utf-8")))
        assert again == parsed[(r.topic, r.partition, r.offset)]
        uuid = parsed[(r.topic, r.partition, r.offset)]["login_uuid"]
        assert (None if r.key is None else bytes(r.key).decode("utf-8")) == uuid


def test_rekey_keeps_values(spark):
    folder = data_dir("odd")
    msgs = B.distinct_messages(folder)
    parsed = B.parse_all(folder)
    out = jobs.rekey_messages(spark, folder).collect()
    assert len(out) == len(msgs)
    for r in out:
        pos = ("user_profiles", r.source_partition, r.source_offset)
        src = msgs[pos]["value"]
        assert (None if r.value is None else bytes(r.value)) == (None if src is None else bytes(src))
        uuid = parsed[pos]["login_uuid"]
        assert (None if r.key is None else bytes(r.key).decode()) == uuid


def test_link_duplicate_profiles_matches_union_find(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        parsed = B.parse_all(folder)
        parent = {p: p for p in parsed}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        owner = {}
        for pos, lv in parsed.items():
            for kind, v in (("u", lv["login_uuid"]), ("e", lv["email"]), ("p", lv["phone"])):
                if v is None or (kind != "u" and v == ""):
                    continue
                if (kind, v) in owner:
                    a, b = find(owner[(kind, v)]), find(pos)
                    if a != b:
                        parent[a] = b
                else:
                    owner[(kind, v)] = pos
        groups = collections.defaultdict(list)
        for pos in parsed:
            groups[find(pos)].append(pos)
        want = {}
        for members in groups.values():
            smallest = min(members, key=lambda p: (p[1], p[2], p[0]))
            for m in members:
                want[m] = (smallest[1], smallest[2], len(members))
        got = {(r.topic, r.partition, r.offset): (r.cluster_partition, r.cluster_offset, r.cluster_size)
               for r in jobs.link_duplicate_profiles(spark, folder).collect()}
        assert got == want


def test_nationality_imputation(spark):
    from userlens.operators.imputation import holdout_accuracy
    from userlens.sources.tables import read_messages
    folder = data_dir("sf0.01")
    acc = holdout_accuracy(read_messages(spark, folder))
    assert acc >= 0.95, acc
    out = jobs.impute_missing_nationality(spark, folder).collect()
    missing = {pos for pos, lv in B.parse_all(folder).items() if lv["nat"] is None}
    assert {(r.topic, r.partition, r.offset) for r in out} == missing
    assert all(r.predicted_nationality and r.predicted_nationality.isupper() for r in out)
    assert all(0 < r.confidence <= 1 for r in out)


def test_people_merge_in_two_loads(spark, scratch):
    from pyspark.sql import functions as F
    from userlens.plans.messages import PEOPLE_COLUMNS, merge_latest_profiles
    from userlens.sources.tables import read_messages
    msgs = read_messages(spark, data_dir("odd"))
    merge_latest_profiles(spark, msgs.where(F.col("partition") < 3), scratch)
    merged = merge_latest_profiles(spark, msgs.where(F.col("partition") >= 3), scratch)
    once = jobs.latest_profile_per_user(spark, data_dir("odd"))
    assert sorted(map(tuple, merged.select(*PEOPLE_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, once.collect()), key=repr)


def test_route_records_sends_valid_rows_on(spark, scratch):
    from userlens.plans.messages import route_records
    from userlens.sources.tables import read_messages
    folder = data_dir("odd")
    route_records(read_messages(spark, folder), f"{scratch}/q", f"{scratch}/a", f"{scratch}/s")
    parsed = B.parse_all(folder)
    valid = {pos for pos, r in B.distinct_messages(folder).items() if not B.reasons(r["value"])}
    rejected = {(r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert rejected == set(parsed) - valid
    analytics = spark.read.parquet(f"{scratch}/a").collect()
    secure = spark.read.parquet(f"{scratch}/s").collect()
    assert len(analytics) == len(secure) == len(valid)
    assert sorted((tuple(r)[:-1] for r in analytics), key=repr) == sorted(
        (B.analytics_row(parsed[p]) for p in valid), key=repr)
    assert {r.id for r in analytics} == {r.id for r in secure}
