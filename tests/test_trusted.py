"""The key-merged trusted table: replays, batch order and compaction leave
the same table."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagecraft.plans import orders as rules
from stagecraft.sources import trusted

from .helpers import rows_of


def _table(spark, path):
    return rows_of(trusted.read_current(spark, path))


def test_merges_in_any_order_and_twice(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/landed_orders.parquet")
    valid, _ = rules.clean_orders(raw)
    batches = [valid.where(F.abs(F.xxhash64("order_ref", "landed_at")) % 3 == i) for i in range(3)]
    expected = rows_of(rules.current_lines(valid).drop("_version"))

    forward = f"{scratch}/forward"
    for b in batches:
        trusted.merge_versions(spark, b, forward)
    assert _table(spark, forward) == expected

    backward = f"{scratch}/backward"
    for b in reversed(batches):
        trusted.merge_versions(spark, b, backward)
    trusted.merge_versions(spark, batches[0], backward)
    assert _table(spark, backward) == expected

    assert trusted.compact(spark, forward) == 3
    trusted.merge_versions(spark, batches[1], forward)
    assert _table(spark, forward) == expected


def test_replayed_batch_changes_nothing(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/landed_orders.parquet")
    valid, _ = rules.clean_orders(raw)
    path = f"{scratch}/t"
    assert trusted.merge_versions(spark, valid, path, batch_name="0.a") == 1
    assert trusted.merge_versions(spark, valid.limit(5), path, batch_name="0.a") == 1
    assert trusted.committed_versions(spark, path) == [1]
    assert len(_table(spark, path)) == rules.current_lines(valid).count()


def test_merges_compact_by_themselves(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/landed_orders.parquet")
    valid, _ = rules.clean_orders(raw)
    batches = [valid.where(F.abs(F.xxhash64("order_ref", "line_no")) % 3 == i) for i in range(3)]
    path = f"{scratch}/auto"
    for b in batches:
        trusted.merge_versions(spark, b, path, compact_after=2)
    assert trusted.pending_deltas(spark, path) == 1
    assert _table(spark, path) == rows_of(rules.current_lines(valid).drop("_version"))


def test_reading_sorts_rows_once(spark, odd_dir, scratch):
    valid, _ = rules.clean_orders(spark.read.parquet(f"{odd_dir}/landed_orders.parquet"))
    for _ in range(2):
        trusted.merge_versions(spark, valid, f"{scratch}/t")
    plan = trusted.read_current(spark, f"{scratch}/t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
