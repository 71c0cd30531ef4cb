"""Approximate, sampled and graph jobs checked against exact computations
done independently here."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from stagecraft.jobs import order_jobs, reading_jobs, stage_jobs
from stagecraft.operators import components, sketches


def _within(approx, exact, rel=0.05, small=40, slack=2):
    return abs(approx - exact) <= (slack if exact < small else rel * exact)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_column_profile_within_tolerance(spark, request, which):
    tables = request.getfixturevalue(which)
    approx = {r["column_name"]: r for r in stage_jobs.order_column_profile_approx(spark, tables).collect()}
    exact = {r["column_name"]: r for r in stage_jobs.order_column_report(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for name, row in exact.items():
        assert approx[name]["n_null"] == row["n_null"]
        assert _within(approx[name]["n_distinct_approx"], row["n_distinct"]), name


def test_column_profile_is_repeatable(spark, tables_dir):
    first = sorted(map(tuple, stage_jobs.order_column_profile_approx(spark, tables_dir).collect()))
    assert first == sorted(map(tuple, stage_jobs.order_column_profile_approx(spark, tables_dir).collect()))


def test_distinct_emails_by_day(spark, tables_dir):
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(substr(landed_at, 1, 10) AS DATE) d, count(DISTINCT lower(trim(email, ' \t\n\r'))) "
            f"FROM read_parquet('{tables_dir}/landed_orders.parquet') GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["n_emails_approx"] for r in order_jobs.approx_emails_by_day(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[d], exact[d]) for d in exact)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_heavy_hitters_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duckdb.sql(f"SELECT city, count(*) FROM read_parquet('{tables}/landed_orders.parquet') WHERE city IS NOT NULL GROUP BY 1").fetchall()
    counts = dict(rows)
    n = sum(counts.values())
    got = {r["city"]: r["est_count"] for r in order_jobs.frequent_cities(spark, tables).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.005 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.005 * n


def test_heavy_hitters_with_one_dominant_value(spark):
    rows = [("hot",)] * 3000 + [(f"c{i}",) for i in range(3000)] + [("warm",)] * 100 + [(None,)] * 50
    df = spark.createDataFrame(rows, "city string").repartition(8)
    got = {r["city"]: r["est_count"] for r in sketches.heavy_hitters(df, "city", 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.005 * 6100


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_quantiles_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    latest = reading_jobs.latest_readings(spark, tables).select("unit", "value").collect()
    groups = {}
    for r in latest:
        key = None if r["unit"] is None else r["unit"].strip().lower()
        if r["value"] is not None and not math.isnan(r["value"]):
            groups.setdefault(key, []).append(r["value"])
        else:
            groups.setdefault(key, [])
    for row in reading_jobs.approx_quantiles_by_unit(spark, tables).collect():
        values = sorted(groups[row["unit_key"]])
        n = len(values)
        assert row["n_values"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            if n == 0:
                assert v is None
                continue
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_sample_is_bernoulli_and_repeatable(spark, tables_dir):
    n = spark.read.parquet(f"{tables_dir}/landed_orders.parquet").count()
    first = stage_jobs.sampled_orders(spark, tables_dir)
    rows = sorted(map(tuple, first.collect()), key=str)
    f = 0.01
    assert abs(len(rows) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert rows == sorted(map(tuple, stage_jobs.sampled_orders(spark, tables_dir).collect()), key=str)
    population = Counter(map(tuple, spark.read.parquet(f"{tables_dir}/landed_orders.parquet").collect()))
    assert all(population[r] >= c for r, c in Counter(rows).items())


def test_preview_is_a_sub_multiset(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/landed_orders.parquet")
    preview = stage_jobs.order_preview(spark, odd_dir).collect()
    assert len(preview) == min(1000, raw.count())
    population = Counter(tuple("None" if v is None else v for v in r) for r in raw.collect())
    assert all(population[tuple(r)] >= c for r, c in Counter(map(tuple, preview)).items())


def _union_find(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_link = {}
    for node, link in pairs:
        if link is None:
            continue
        if link in first_by_link:
            a, b = find(node), find(first_by_link[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_link[link] = node
    comp = {x: find(x) for x in nodes}
    sizes = Counter(comp.values())
    return {x: (comp[x], sizes[comp[x]]) for x in nodes}


def test_components_on_chains(spark):
    # Made-up orders: a chain a-b-c-d through shared addresses, a pair, a loner.
    pairs = [("d", "m3"), ("c", "m3"), ("c", "m2"), ("b", "m2"), ("b", "m1"), ("a", "m1"),
             ("x", "m9"), ("y", "m9"), ("z", None)]
    edges = spark.createDataFrame(pairs, "node string, link string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in components.linked_components(edges).collect()}
    assert got == _union_find(pairs, {p[0] for p in pairs})


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_buyer_groups_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duckdb.sql(
        f"SELECT order_ref, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM read_parquet('{tables}/landed_orders.parquet')"
    ).fetchall()
    expected = _union_find(rows, {r[0] for r in rows})
    got = {r["order_ref"]: (r["component"], r["component_size"]) for r in order_jobs.buyer_groups(spark, tables).collect()}
    assert got == expected


def test_exact_median_across_partitions(spark):
    from stagecraft.operators.quantiles import exact_median

    rows = [("a", float(i)) for i in range(1, 1002)] + [("b", 1.0), ("b", 4.0)] + [(None, 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["n_values"], r["median_value"]) for r in exact_median(df, "g", "v").collect()}
    assert got == {"a": (1001, 501.0), "b": (2, 2.5), None: (1, 7.0)}
