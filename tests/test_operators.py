"""Operators against brute-force versions on generated rows, odd rows included
(NULL keys, NULL dates, repeated rows, one very common key)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brickyard.operators.dedup import keep_latest
from brickyard.operators.quality import duplicate_keys, key_records
from brickyard.operators.surrogate import assign_surrogate_key
from brickyard.operators.topk import top_ranked
from brickyard.operators.versions import derive_validity, derive_validity_window

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

keys = st.one_of(st.none(), st.integers(0, 4))
days = st.one_of(st.none(), st.integers(0, 5).map(lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)))
rows = st.lists(st.tuples(keys, days, st.integers(0, 3)), min_size=0, max_size=40)


@SETTINGS
@given(rows=rows, partitions=st.integers(1, 5))
def test_surrogate_keys_are_dense_and_ordered(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k int, d date, v int")
    out = assign_surrogate_key(df, ["k"], "sk", num_partitions=partitions).collect()
    assert sorted(r.sk for r in out) == list(range(1, len(rows) + 1))
    by_key = sorted(out, key=lambda r: r.sk)
    order = [(r.k is not None, r.k or 0, r.d is not None, r.d or dt.date.min, r.v) for r in by_key]
    assert order == sorted(order)
    assert Counter((r.k, r.d, r.v) for r in out) == Counter(rows)


def test_surrogate_keys_split_one_hot_value(spark):
    rows = [(1, None, 0)] * 300 + [(2, None, i) for i in range(30)]
    df = spark.createDataFrame(rows, "k int, d date, v int")
    out = assign_surrogate_key(df, ["k"], "sk", num_partitions=6)
    assert sorted(r.sk for r in out.collect()) == list(range(1, 331))
    assert max(r.sk for r in out.collect() if r.k == 1) == 300


@SETTINGS
@given(rows=rows)
def test_keep_latest_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k int, d date, v int")
    got = sorted((tuple(r) for r in keep_latest(df, "k", "d").collect()), key=repr)
    best = {}
    for k, d, v in rows:
        rank = (d is not None, d or dt.date.min, v)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, d, v))
    assert got == sorted((v for _, v in best.values()), key=repr)


@SETTINGS
@given(rows=rows)
def test_validity_ranges_match_window_form(spark, rows):
    data = [(k, d, None, v) for k, d, v in rows]
    df = spark.createDataFrame(data, "k int, s date, e date, v int")
    a = Counter(tuple(r) for r in derive_validity(df, "k", "s", "e", ["v"]).collect())
    b = Counter(tuple(r) for r in derive_validity_window(df, "k", "s", "e", ["v"]).collect())
    assert a == b


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-3, 6)), max_size=40), k=st.integers(1, 4))
def test_top_ranked_matches_competition_rank(spark, values, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, total bigint")
    got = sorted((r.id, r.rank) for r in top_ranked(df, "total", k).collect())
    present = [v for v in values if v is not None]
    expected = sorted((i, 1 + sum(1 for w in present if w > v)) for i, v in enumerate(values)
                      if v is not None and 1 + sum(1 for w in present if w > v) <= k)
    assert got == expected


@SETTINGS
@given(rows=rows)
def test_duplicate_keys_and_their_records(spark, rows):
    df = spark.createDataFrame(rows, "k int, d date, v int")
    counts = Counter(k for k, _, _ in rows)
    assert sorted((r.k is None, r.k or 0, r.n) for r in duplicate_keys(df, "k").collect()) == \
        sorted((k is None, k or 0, n) for k, n in counts.items() if n > 1)
    expected = Counter(r for r in rows if r[0] is not None and counts[r[0]] > 1)
    assert Counter(tuple(r) for r in key_records(df, "k").collect()) == expected


@SETTINGS
@given(rows=rows, partitions=st.integers(1, 6))
def test_next_in_order_matches_lead(spark, rows, partitions):
    from brickyard.operators.sequence import next_in_order
    df = spark.createDataFrame(rows, "k int, d date, v int")
    got = next_in_order(df, "k", ["d", "v"], "d", "nxt", num_partitions=partitions,
                        has_next="more").collect()
    groups = {}
    for k, d, v in rows:
        groups.setdefault(k, []).append((d is not None, d or dt.date.min, v, d))
    expected = Counter()
    for k, items in groups.items():
        items.sort()
        for i, (_, _, v, d) in enumerate(items):
            last = i + 1 == len(items)
            expected[(k, d, v, None if last else items[i + 1][3], not last)] += 1
    assert Counter(tuple(r) for r in got) == expected


def test_next_in_order_spreads_one_hot_key(spark):
    from brickyard.operators.sequence import next_in_order
    base = dt.date(2020, 1, 1)
    rows = [(1, base + dt.timedelta(i), i) for i in range(400)] + [(2, base, 0), (None, base, 1)]
    df = spark.createDataFrame(rows, "k int, d date, v int")
    got = {(r.k, r.v): r.nxt for r in next_in_order(df, "k", ["d"], "d", "nxt",
                                                      num_partitions=7).collect()}
    assert all(got[(1, i)] == base + dt.timedelta(i + 1) for i in range(399))
    assert got[(1, 399)] is None and got[(2, 0)] is None and got[(None, 1)] is None


def test_salted_join_equals_plain_join(spark):
    from brickyard.operators.joins import find_hot_keys, salted_left_join
    lines = [(1, i) for i in range(500)] + [(2, i) for i in range(20)] + [(None, 0), (9, 1)] \
        + [(1, 7)] * 50
    left = spark.createDataFrame(lines, "k int, v int")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "rk int, name string")
    hot = find_hot_keys(left, "k", sample_fraction=1.0, min_share=0.3, partitions=6)
    assert hot == {1: 6}  # 95% of the rows fill six of six tasks
    salted = salted_left_join(left, right, "k", "rk", hot)
    plain = left.join(right, left.k == right.rk, "left")
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in plain.collect())


def test_fact_is_the_same_under_forced_skew_and_shuffled_joins(spark, monkeypatch):
    from conftest import data_dir
    from brickyard.plans import gold, refresh
    run = refresh.current_run(spark, data_dir("sf0.001"))
    sales = run.silver("crm_sales_details")
    dim_p, dim_c = run.gold("dim_products"), run.gold("dim_customers")
    expected = Counter(tuple(r) for r in run.gold("fact_sales").collect())
    monkeypatch.setattr("brickyard.operators.joins.range_partitions", lambda df: 400)
    monkeypatch.setattr("brickyard.operators.joins.HOT_KEY_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("brickyard.operators.joins.HOT_KEY_MIN_SHARE", 0.005)
    from brickyard.operators.joins import find_hot_keys
    assert max(find_hot_keys(sales, "sls_prd_key").values()) > 10
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for size in ("-1", threshold):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        assert Counter(tuple(r) for r in gold.fact_sales(sales, dim_p, dim_c).collect()) == expected


def test_salted_join_with_hot_lookup_side(spark):
    from brickyard.operators.joins import find_hot_keys, salted_left_join
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")],
                                 "k int, name string")
    # One key delivered many times on the lookup side, like a repeated ERP row.
    right = spark.createDataFrame([(1, 0)] * 300 + [(2, 1), (2, 2)], "rk int, v int")
    hot = find_hot_keys(right, "rk", sample_fraction=1.0, min_share=0.3, partitions=7)
    assert hot == {1: 7}
    salted = salted_left_join(left, right, "k", "rk", hot, hot_side="right")
    plain = left.join(right, left.k == right.rk, "left")
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in plain.collect())


def test_profile_counts_empty_text_as_a_value(spark):
    from brickyard.operators.profile import column_profile
    df = spark.createDataFrame([("",), ("a",), (None,), ("",), (" ",)], "t string")
    (row,) = column_profile(df, "x").collect()
    assert (row.rows, row.nulls, row.approx_distinct) == (5, 1, 3)


def test_range_partitions_grow_with_input(spark):
    from conftest import data_dir
    from brickyard.operators.sizing import input_bytes, range_partitions
    from brickyard.sources.feeds import read_raw
    df = read_raw(spark, data_dir("sf0.01"), "crm_sales_details")
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert input_bytes(df) > 0
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
        assert range_partitions(df) > floor
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert range_partitions(df) >= floor


def test_salted_semi_and_anti_joins_equal_plain_ones(spark):
    from brickyard.operators.joins import anti_join, salted_left_join
    left = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (3, 0), (None, 0)],
                                 "k int, v int")
    right = spark.createDataFrame([(1,), (1,), (2,), (None,)], "rk int")
    for how in ("left_semi", "left_anti"):
        salted = salted_left_join(left, right, "k", "rk", {1: 5}, how=how)
        plain = left.join(right, left.k == right.rk, how)
        assert salted.columns == plain.columns
        assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in plain.collect())
    anti = anti_join(left, right, "k", "rk", hot_keys={1: 5})
    assert sorted((tuple(r) for r in anti.collect()), key=repr) == sorted([(3, 0), (None, 0)], key=repr)


def test_lookups_too_large_to_broadcast_are_joined_without_a_sort(spark):
    from brickyard.operators.joins import salted_left_join
    from pyspark.sql import functions as F

    lines = spark.range(1_000).select((F.col("id") % 50).alias("k"))
    lookup = spark.range(40).select(F.col("id").alias("rk"), (F.col("id") * 2).alias("v"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_left_join(lines, lookup, "k", "rk", {7: 3})
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort " not in plan
        assert sorted((r.k, r.v) for r in joined.collect() if r.k in (7, 45)) == [(7, 14)] * 20 + [(45, None)] * 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_range_partitions_follow_the_size_of_rows_in_memory(spark, tmp_path):
    from brickyard.operators.sizing import ADVISORY_CONF, input_bytes, range_partitions

    spark.range(200_000).selectExpr("id % 10 as k", "id").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    before = spark.conf.get(ADVISORY_CONF)
    spark.conf.set(ADVISORY_CONF, str(input_bytes(df) // 10))
    try:
        assert range_partitions(df) >= 50  # ten pieces of the file, whose rows take several times its size
    finally:
        spark.conf.set(ADVISORY_CONF, before)
