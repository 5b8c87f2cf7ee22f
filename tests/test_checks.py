"""Foreign-key and listener-table checks."""

from encore.operators import checks


def test_user_fk_split(spark):
    df = spark.createDataFrame([(1, "a"), (999, "b"), (999, "c"), (None, "d")], "user_id bigint, name string")
    listeners = spark.createDataFrame([(1, "x@example.org")], "id bigint, email string")
    valid, orphans = checks.split_user_fk(df, listeners)
    assert sorted(r["name"] for r in valid.collect()) == ["a", "d"]
    assert sorted(r["name"] for r in orphans.collect()) == ["b", "c"]
    assert [tuple(r) for r in checks.orphan_user_ids(df, listeners).collect()] == [(999, 2)]


def test_check_users(spark):
    # made-up accounts with a repeated id, a missing id and an overlong address
    rows = [(1, "a@example.org"), (1, "b@example.org"), (None, "c@example.org"), (None, None),
            (2, "x" * 257), (3, "é" * 256), (4, None)]
    df = spark.createDataFrame(rows, "id bigint, email string")
    got = sorted((r["id"] if r["id"] is not None else -1, r["violation"]) for r in checks.check_users(df).collect())
    assert got == [(-1, "null_id"), (1, "duplicate_id"), (2, "email_too_long")]


def test_check_users_clean(spark):
    df = spark.createDataFrame([(1, "a@example.org")], "id bigint, email string")
    assert checks.check_users(df).count() == 0
