"""Distributed numbering equals a plain sort, including across partitions."""

from pyspark.sql import functions as F

from hirestar.operators.keys import assign_keys, ordered_row_number, per_key_running


def _rows():
    # A hot value shared by most rows, nulls in the leading column, and a
    # unique key to break ties.
    rows = [(i, 5.0 if i % 3 else float(i % 11), f"n{i}") for i in range(1, 120)]
    rows += [(200 + i, None, "none") for i in range(6)]
    return rows


def _expected(rows):
    # Descending value with nulls last, then ascending key.
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    return {r[0]: pos for pos, r in enumerate(ordered, start=1)}


def test_ordered_row_number_single_and_partitioned(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, v double, name string")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    want = _expected(rows)
    for limit in (1_000_000, 7):
        got = {r["id"]: r["pos"] for r in
               ordered_row_number(df, order, "pos", max_rows_per_task=limit).collect()}
        assert got == want, limit


def test_keys_of_one_shared_value_are_split(spark):
    df = spark.range(1, 1001).selectExpr("0L AS seq", "id")
    out, n = assign_keys(df, ["seq", "id"], "key", rows_per_bucket=100)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = out.withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(merging, before)
    assert n == 1000 and all(r["key"] == r["id"] for r in rows)
    assert len({r["part"] for r in rows}) > 1


def test_assign_keys_matches_row_order(spark):
    rows = [(i % 13, i, f"r{i}") for i in range(1, 90)]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, name string")
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    want = {r[1]: 100 + pos for pos, r in enumerate(ordered, start=1)}
    for per_bucket in (1_000_000, 9):
        out, n = assign_keys(df, ["seq", "id"], "key", offset=100, rows_per_bucket=per_bucket)
        assert n == len(rows)
        assert {r["id"]: r["key"] for r in out.collect()} == want


def test_large_tables_are_sorted_once_for_their_keys(spark):
    """Only the sizes of the ranges go through a window, not the rows."""
    df = spark.range(1000).select("id", F.col("id").alias("seq"))
    out, _ = assign_keys(df, ["seq", "id"], "key", rows_per_bucket=100)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
    assert [r.key for r in out.orderBy("id").collect()] == list(range(1, 1001))


def test_per_key_running_matches_windows(spark):
    # One hot key with most rows, a null key, and null values to fill over.
    rows = [(1, s, None if s % 4 else f"w{s}") for s in range(1, 80)]
    rows += [(2, s, None) for s in range(5, 60, 9)]
    rows += [(None, s, "x" if s == 30 else None) for s in (10, 30, 50)]
    rows += [(3, 70, "only")]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string")
    want = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        last = None
        for i, r in enumerate(mine, start=1):
            last = r[2] if r[2] is not None else last
            want[(key, r[1])] = (i, mine[0][1], last)
    for per_bucket in (1_000_000, 6):
        out = per_key_running(df, ["k"], "seq", rank_col="r", first_col="f",
                              fill={"filled": "v"}, rows_per_bucket=per_bucket)
        assert out.columns == ["k", "seq", "v", "r", "f", "filled"]
        got = {(r["k"], r["seq"]): (r["r"], r["f"], r["filled"]) for r in out.collect()}
        assert got == want, per_bucket
