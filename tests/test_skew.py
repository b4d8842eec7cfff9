"""Hot keys: one username or email holding a third of all rows (made-up rows)."""

from userlens.operators import privacy as P


def _docs(spark, n=300):
    rows = [(f"d{i:04d}", "hot_user " if i % 3 == 0 else f"user{i}", "MV") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, username string, nationality string")


def test_erasure_without_broadcast(spark, monkeypatch):
    docs = _docs(spark)
    requests = spark.createDataFrame([(1, " HOT_USER", None), (2, "user4", None), (3, None, None)],
                                     "request_id bigint, username string, requested_at timestamp")
    want_kept = 300 - 100 - 1
    assert P.erase_subjects(docs, requests).count() == want_kept
    audit = {r.request_id: r.matched_documents for r in P.erasure_audit(docs, requests).collect()}
    monkeypatch.setattr(P, "SUBJECT_BROADCAST_ROWS", 0)
    assert P.erase_subjects(docs, requests).count() == want_kept
    assert {r.request_id: r.matched_documents for r in P.erasure_audit(docs, requests).collect()} == audit
    assert audit == {1: 100, 2: 1, 3: 0}
