"""Estimates over the stored collection, checked against exact counts."""

import collections
import re

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir
from userlens.plans import reports


def _ages(folder):
    out = []
    for r in B.rows(folder, "profile_documents"):
        a = r["age"]
        if a is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", a):
            v = int(a.strip())
            if -2**31 <= v < 2**31:
                out.append(v)
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    ages = _ages(folder)
    n = len(ages)
    got = {r.q: r.age for r in reports.approx_age_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9]
    for q, age in got.items():
        ranks = [i + 1 for i, a in enumerate(ages) if a == age]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitter_domains(spark, scale):
    folder = data_dir(scale)
    counts = collections.Counter(r["email_domain"] for r in B.rows(folder, "profile_documents")
                                 if r["email_domain"] is not None)
    n = sum(counts.values())
    got = {r.email_domain: r.user_count for r in reports.approx_top_domains(spark, folder).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, c in got.items():
        assert abs(c - counts[d]) <= 0.001 * n
