"""Session helpers: bounded broadcasts and run folders."""

from userlens.session import is_small, run_dir, shared_dir, sized_broadcast


def _broadcast_hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_below_the_bound(spark):
    df = spark.range(50)
    assert is_small(df, 50) and not is_small(df, 49)
    assert _broadcast_hinted(sized_broadcast(df, 100))
    assert not _broadcast_hinted(sized_broadcast(df, 10))


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(base) or a.split(":", 1)[-1].lstrip("/").startswith(base.split(":", 1)[-1].lstrip("/"))
