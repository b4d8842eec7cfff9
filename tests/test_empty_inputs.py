"""Empty inputs give empty reports with the right columns, not errors."""

from tests.conftest import data_dir
from userlens.operators import messages as M
from userlens.operators import quality as Q
from userlens.operators import reports as R
from userlens.plans.dashboard import refresh_reports
from userlens.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA
from userlens.sources.tables import read_country_codes


def test_empty_collection(spark):
    docs = spark.createDataFrame([], DOCUMENT_SCHEMA)
    countries = read_country_codes(spark, data_dir("sf0.01"))
    for report in (R.nationality_gender_counts, R.email_domain_counts, R.country_counts, R.age_histogram,
                   R.nationality_counts, R.gender_share_by_nationality, R.top_domains_by_nationality,
                   R.duplicate_documents, R.approx_age_quantiles, R.approx_top_domains):
        assert report(docs).count() == 0
    coverage = R.country_coverage(docs, countries).collect()
    assert len(coverage) == countries.count() and all(r.user_count is None for r in coverage)
    avg = R.average_age(docs).collect()
    assert [(r.avg_age, r.user_count) for r in avg] == [(None, 0)]
    stored = refresh_reports(spark, docs, countries)
    assert stored["nationality_gender_counts"].count() == 0
    assert [(r.avg_age, r.user_count) for r in stored["average_age"].collect()] == [(None, 0)]


def test_empty_topic(spark):
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    assert M.parse_profiles(msgs).count() == 0
    assert M.secure_profiles(msgs).count() == 0
    c = Q.validation_counts(Q.with_validation(msgs)).collect()[0]
    assert (c.rows_read, c.accepted, c.rejected) == (0, 0, 0)
    assert M.approx_distinct_users(msgs).collect()[0].distinct_users == 0
