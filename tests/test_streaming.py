"""Streams over several landed files must end equal to the batch jobs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import as_bag, data_dir
from userlens.operators import messages as M
from userlens.operators import privacy as P
from userlens.operators import quality as Q
from userlens.operators import reports as R
from userlens.operators.report_counts import nationality_ages, report_counts
from userlens.schemas import ANALYTICS_COLUMNS, POSITION
from userlens.sources.tables import read_country_codes, read_erasure_requests, read_messages
from userlens.streaming import live
from userlens.streaming.ingest import ProfileIngest, run_to_end
from userlens.streaming.source import read_message_stream


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The odd topic table landed as five files, so a stream sees five micro-batches."""
    folder = data_dir("odd")
    landing = str(tmp_path_factory.mktemp("landing"))
    msgs = read_messages(spark, folder)
    msgs.repartition(5, "partition", "offset").write.mode("overwrite").parquet(landing)
    return folder, landing, msgs


def _stream(spark, landing):
    return read_message_stream(spark, landing, max_files_per_trigger=1)


def test_fanout_equals_batch(spark, landed, scratch):
    folder, landing, msgs = landed
    job = ProfileIngest(scratch)
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    assert len(job.secure.batch_ids(spark)) >= 2
    secure, analytics = job.read_secure(spark), job.read_analytics(spark)
    assert as_bag(secure.collect()) == as_bag(M.secure_profiles(msgs).collect())
    assert as_bag(analytics.collect()) == as_bag(M.analytics_profiles(msgs).collect())
    assert {r.id for r in secure.collect()} == {r.id for r in analytics.collect()}
    # A second run over the same checkpoint reads nothing new and changes nothing.
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    assert job.read_secure(spark).count() == secure.count()


def test_validation_metrics_and_erasure(spark, landed, scratch):
    folder, landing, msgs = landed
    job = ProfileIngest(scratch, validate=True, metrics=True,
                        erasure_requests=lambda s: read_erasure_requests(s, folder))
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    sums = job.read_metrics(spark).agg(*[F.sum(c).alias(c) for c in ("rows_read", "accepted", "rejected")])
    assert as_bag(sums.collect()) == as_bag(Q.validation_counts(Q.with_validation(msgs)).collect())
    quarantine = job.read_quarantine(spark)
    want_q = Q.validate_profiles(msgs).where(~F.col("valid"))
    assert {tuple(r)[:3] for r in quarantine.collect()} == {tuple(r)[:3] for r in want_q.collect()}
    valid_ids = M.analytics_profiles(msgs).join(
        Q.validate_profiles(msgs).where("valid").select(
            M.position_id().alias("id")), "id", "left_semi")
    kept = P.erase_subjects(valid_ids, read_erasure_requests(spark, folder)).select(*ANALYTICS_COLUMNS)
    assert as_bag(job.read_analytics(spark).collect()) == as_bag(kept.collect())


def test_live_views_equal_batch(spark, landed, scratch):
    folder, landing, msgs = landed
    q1, registry = live.start_user_registry(_stream(spark, landing), scratch, f"{scratch}/c1")
    run_to_end(q1)
    people = M.latest_profile_per_user(msgs)
    recs = M.people_records(msgs).groupBy("login_uuid").agg(F.min("timestamp").alias("first_seen"))
    want = recs.join(people.select("login_uuid", "record_count"), "login_uuid")
    assert as_bag(live.user_registry(spark, registry).collect()) == as_bag(want.collect())

    q2, windows = live.start_volume_windows(_stream(spark, landing), scratch, f"{scratch}/c2")
    run_to_end(q2)
    hours = msgs.groupBy(F.window("timestamp", "1 hour").alias("w")).count()
    assert as_bag(windows.read(spark).collect()) == as_bag(
        hours.select("w.start", "w.end", "count").collect())

    q3, top = live.start_top_domains(_stream(spark, landing), scratch, f"{scratch}/c3")
    run_to_end(q3)
    assert as_bag(top.newest(spark).collect()) == as_bag(
        R.top_email_domains(M.analytics_profiles(msgs)).collect())

    q4, reports = live.start_live_reports(_stream(spark, landing), read_country_codes(spark, folder),
                                          scratch, f"{scratch}/c4")
    run_to_end(q4)
    snap = reports.newest(spark)
    rows = M.analytics_profiles(msgs)
    ng = snap.where("chart = 'nationality_gender'").select("label", "series", "user_count")
    assert as_bag(ng.collect()) == as_bag(R.nationality_gender_counts(rows).collect())
    cov = snap.where("chart = 'country_map'").select("label", "series", "user_count")
    assert as_bag(cov.collect()) == as_bag(R.country_coverage(rows, read_country_codes(spark, folder)).collect())
    avg = snap.where("chart = 'average_age'").select("value", "user_count").collect()[0]
    want_avg = R.average_age(rows).collect()[0]
    assert avg.user_count == want_avg.user_count
    assert abs(avg.value - want_avg.avg_age) < 1e-9


def test_top_domains_climbing_from_below(spark, scratch):
    """A domain ranked below tenth after the first file leads after the second."""
    # Made-up addresses for the test.
    def msg(i, domain):
        body = '{"email": "user%d@%s"}' % (i, domain)
        return (None, bytearray(body.encode()), "user_profiles", 0, i, None, 0)
    first = [msg(i, f"d{i % 12}.example") for i in range(120)] + [msg(200, "late.example")]
    second = [msg(300 + i, "late.example") for i in range(40)]
    landing = f"{scratch}/landing"
    schema = read_message_stream.__globals__["MESSAGE_SCHEMA"]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    q, top = live.start_top_domains(_stream(spark, landing), scratch, f"{scratch}/c")
    run_to_end(q)
    rows = top.newest(spark).orderBy(F.desc("user_count"), "email_domain").collect()
    assert rows[0].email_domain == "late.example" and rows[0].user_count == 41
    assert len(rows) == 10


def test_continuous_trigger_picks_up_new_files(spark, scratch):
    folder = data_dir("odd")
    msgs = read_messages(spark, folder)
    landing = f"{scratch}/landing"
    msgs.where(F.col("partition") < 3).write.parquet(landing)
    job = ProfileIngest(f"{scratch}/tables")
    query = job.start(read_message_stream(spark, landing), f"{scratch}/ckpt", trigger="1 second")
    try:
        query.processAllAvailable()
        msgs.where(F.col("partition") >= 3).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_bag(job.read_analytics(spark).collect()) == as_bag(M.analytics_profiles(msgs).collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=st.integers(1, 5), seed=st.integers(0, 1000))
def test_batch_boundaries_do_not_matter(spark, files, seed):
    import tempfile
    msgs = read_messages(spark, data_dir("odd"))
    base = tempfile.mkdtemp(prefix="userlens-boundaries-")
    landing = f"{base}/landing"
    msgs.withColumn("_f", (F.rand(seed) * files).cast("int")).repartition(files, "_f").drop("_f") \
        .write.parquet(landing)
    job = ProfileIngest(f"{base}/tables")
    run_to_end(job.start(_stream(spark, landing), f"{base}/c1"))
    assert as_bag(job.read_secure(spark).collect()) == as_bag(M.secure_profiles(msgs).collect())
    q, top = live.start_top_domains(_stream(spark, landing), base, f"{base}/c2")
    run_to_end(q)
    assert as_bag(top.newest(spark).collect()) == as_bag(
        R.top_email_domains(M.analytics_profiles(msgs)).collect())


def test_replayed_messages_of_erased_people_stay_out(spark, scratch):
    from userlens.operators.privacy import subject_keys
    folder = data_dir("odd")
    msgs = read_messages(spark, folder)
    requests = read_erasure_requests(spark, folder)
    landing = f"{scratch}/landing"
    msgs.repartition(2).write.parquet(landing)
    job = ProfileIngest(f"{scratch}/tables", erasure_requests=lambda s: read_erasure_requests(s, folder))
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    msgs.repartition(2).write.mode("append").parquet(landing)  # the whole topic delivered again
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    subjects = {r.subject for r in subject_keys(requests).collect()}
    for table in (job.read_secure(spark), job.read_analytics(spark)):
        rows = table.collect()
        assert len({r.id for r in rows}) == len(rows)
        assert not any(r.username is not None and r.username.strip().lower() in subjects for r in rows)
    kept = P.erase_subjects(M.analytics_profiles(msgs), requests)
    assert as_bag(R.nationality_gender_counts(job.read_analytics(spark)).collect()) == as_bag(
        R.nationality_gender_counts(kept).collect())


def stored_usernames(spark, folder):
    """Usernames in every Parquet file below a folder that has such a column."""
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(folder)
    return {r.username for r in files.select("username").distinct().collect()}


def test_erasure_reaches_every_stored_file_and_lasts(spark, scratch):
    folder, landing = data_dir("odd"), f"{scratch}/landing"
    msgs, requests = read_messages(spark, folder), read_erasure_requests(spark, folder)
    msgs.repartition(3).write.parquet(landing)
    job = ProfileIngest(f"{scratch}/tables", reports=True)
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    subjects = {r.subject for r in P.subject_keys(requests).collect()}
    named = lambda names: {n for n in names if n is not None and n.strip().lower() in subjects}
    assert named(stored_usernames(spark, job.out))
    secure, analytics = (as_bag(P.erase_subjects(table(msgs), requests).collect()) for table in (M.secure_profiles, M.analytics_profiles))
    kept = P.erase_subjects(M.analytics_profiles(msgs), requests)
    for _ in range(2):
        job.erase(spark, requests)
        assert as_bag(job.read_secure(spark).collect()) == secure and as_bag(job.read_analytics(spark).collect()) == analytics
        assert not named(stored_usernames(spark, job.out))
        stored = job.report_counts.read(spark).where("report = 'nationality_gender'").select("k1", "k2", "user_count")
        assert as_bag(stored.collect()) == as_bag(R.nationality_gender_counts(kept).collect())
    # The whole topic comes again, once as it was and once at new positions.
    msgs.coalesce(1).write.mode("append").parquet(landing)
    msgs.withColumn("offset", F.col("offset") + 10_000_000).coalesce(1).write.mode("append").parquet(landing)
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    assert not named(stored_usernames(spark, job.out))
    assert job.read_secure(spark).count() == 2 * len(secure)


def test_counts_survive_a_crash_between_two_writes(spark, landed, scratch):
    """The first batch fails after its counts were stored; its retry must not add them again."""
    folder, landing, msgs = landed

    class Crashing(ProfileIngest):
        def write_secure_batch(self, rows, batch_id):
            self.report_counts.add(report_counts(rows.withColumn("country", F.lit(None).cast("string"))), batch_id)
            raise RuntimeError("made-up crash")

    options = {"validate": True, "reports": True}
    with pytest.raises(Exception, match="made-up crash"):
        run_to_end(Crashing(scratch, **options).start(_stream(spark, landing), f"{scratch}/ckpt"))
    job = ProfileIngest(scratch, **options)
    run_to_end(job.start(_stream(spark, landing), f"{scratch}/ckpt"))
    valid = Q.with_validation(msgs).where("valid").select(*POSITION, F.col("_profile.nat").alias("n"), F.col("_profile.dob.age").cast("int").alias("a"))
    want = valid.dropDuplicates(POSITION).where("n IS NOT NULL").groupBy("n").agg(F.count("*"), F.avg("a"))
    assert as_bag(nationality_ages(job.report_counts.read(spark)).collect()) == as_bag(want.collect())
