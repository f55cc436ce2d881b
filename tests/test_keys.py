"""Dense numbering, skew-safe ordering helpers and the two-batch dimension load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobstar.operators import dimensions as dims
from jobstar.operators import keys
from jobstar.operators.ordering import global_positions, number_within_groups, with_previous

SITES_DDL = "website_name string, website_url string, source_rank int"


def _rows(spark, companies, day):
    data = [(c, "alpha", f"alpha/2024/10/{day:02d}/f.csv", i + 1) for i, c in enumerate(companies)]
    df = spark.createDataFrame(data, "company_name string, website_name string, source_file string, line_no bigint")
    sites = spark.createDataFrame([("alpha", "https://a.example/", 1)], SITES_DDL)
    return dims.with_order_key(df, sites)


def _pairs(df, id_col="company_name_id", value_col="company_name"):
    return sorted((r[id_col], r[value_col]) for r in df.collect())


def test_two_batch_dimension_load(spark):
    batch1 = _rows(spark, ["B", "A", None, "B"], 1)
    batch2 = _rows(spark, ["A", "C", None, "D"], 2)
    stored = dims.build_dimension(batch1, "company_name", "company_name_id")
    assert _pairs(stored) == [(1, "B"), (2, "A"), (3, None)]
    batch_dim = dims.build_dimension(batch2, "company_name", "company_name_id")
    assert _pairs(batch_dim) == [(1, "A"), (2, "C"), (3, None), (4, "D")]
    shifted = keys.offset_ids(batch_dim, "company_name_id", keys.stored_max_id(stored, "company_name_id"))
    assert _pairs(shifted) == [(4, "A"), (5, "C"), (6, None), (7, "D")]
    new = keys.new_dimension_members(batch_dim, stored, "company_name", "company_name_id")
    assert _pairs(new) == [(5, "C"), (7, "D")]
    deduped = keys.dedup_dimension(stored.unionByName(shifted), "company_name", "company_name_id")
    assert _pairs(deduped) == [(1, "B"), (2, "A"), (3, None), (5, "C"), (7, "D")]
    renumbered = keys.renumber_ids(deduped, "company_name", "company_name_id")
    assert sorted((r.old_id, r.new_id, r.company_name) for r in renumbered.collect()) == [
        (1, 1, "B"), (2, 2, "A"), (3, 3, None), (5, 4, "C"), (7, 5, "D")]
    members = dims.members_by_first_appearance(batch2, "company_name")
    upserted = stored.unionByName(
        keys.upsert_members(stored, members, "company_name", "company_name_id").select(
            "company_name_id", "company_name"))
    assert _pairs(upserted) == [(1, "B"), (2, "A"), (3, None), (4, "C"), (5, "D")]
    both = dims.build_dimension(batch1.unionByName(batch2), "company_name", "company_name_id")
    assert _pairs(both) == _pairs(upserted)
    kept = keys.union_keep_first(stored, shifted, "company_name", "company_name_id")
    assert sorted((r.company_name_id, r.company_name, r.origin) for r in kept.collect()) == [
        (1, "B", "stored"), (2, "A", "stored"), (3, None, "stored"), (5, "C", "batch"), (7, "D", "batch")]


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    one = global_positions(df.coalesce(1), [F.col("k").asc()], "pos")
    many = global_positions(df.repartition(13), [F.col("k").asc()], "pos")
    expected = [(k, k + 1) for k in range(5000)]
    assert sorted((r.k, r.pos) for r in one.collect()) == expected
    assert sorted((r.k, r.pos) for r in many.collect()) == expected


def test_hot_group_numbering_and_previous(spark):
    # One hot group holds most rows; the helpers must match a per-group brute force.
    data = [("hot" if i % 10 else f"g{i % 7}", i, f"v{i % 3}") for i in range(3000)]
    df = spark.createDataFrame(data, "g string, t long, v string").repartition(9)
    numbered = number_within_groups(df, ["g"], [F.col("t").asc()], "n").collect()
    by_group: dict[str, list[int]] = {}
    for g, t, _ in data:
        by_group.setdefault(g, []).append(t)
    expected = {(g, t): i + 1 for g, ts in by_group.items() for i, t in enumerate(sorted(ts))}
    assert {(r.g, r.t): r.n for r in numbered} == expected
    prev = with_previous(df, ["g"], [F.col("t").asc()], ["v"]).collect()
    value = {t: v for _, t, v in data}
    order = {g: sorted(ts) for g, ts in by_group.items()}
    expected_prev = {}
    for g, ts in order.items():
        for i, t in enumerate(ts):
            expected_prev[t] = value[ts[i - 1]] if i else None
    assert {r.t: r.prev_v for r in prev} == expected_prev


def test_first_appearance_follows_run_date_then_rank(spark):
    data = [("X", "beta", "beta/2024/10/01/f.csv", 1), ("Y", "alpha", "alpha/2024/10/01/f.csv", 1),
            ("Z", "gamma", "gamma/2024/10/01/f.csv", 1), ("W", "beta", "beta/2024/09/30/f.csv", 5)]
    df = spark.createDataFrame(data, "company_name string, website_name string, source_file string, line_no bigint")
    sites = spark.createDataFrame([("alpha", "u", 1), ("beta", "u", 2)], SITES_DDL)
    dim = dims.build_dimension(dims.with_order_key(df, sites), "company_name", "company_name_id")
    assert _pairs(dim) == [(1, "W"), (2, "Y"), (3, "X"), (4, "Z")]
    assert dt.date(2024, 9, 30) < dt.date(2024, 10, 1)
