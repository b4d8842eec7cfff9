"""Reports come in the order that their reference SQL states, ties included."""

import pytest

from tests.conftest import data_dir, duckdb_rows
from userlens.plans import reports


@pytest.mark.parametrize("job, sql", [
    (reports.nationality_gender_counts, reports.NATIONALITY_GENDER_COUNTS_SQL),
    (reports.email_domain_counts, reports.EMAIL_DOMAIN_COUNTS_SQL),
    (reports.top_email_domains, reports.TOP_EMAIL_DOMAINS_SQL),
    (reports.country_counts, reports.COUNTRY_COUNTS_SQL),
    (reports.nationality_counts, reports.NATIONALITY_COUNTS_SQL),
])
def test_rows_keep_their_order(spark, job, sql):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        assert [tuple(r) for r in job(spark, folder).collect()] == duckdb_rows(sql, folder)
