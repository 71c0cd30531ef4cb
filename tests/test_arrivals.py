"""Rows that a stream takes once, and how small batches are written."""

from __future__ import annotations

from stagecraft.plans import orders as order_rules
from stagecraft.streaming import arrivals, sinks
from stagecraft.streaming import orders as order_streams
from stagecraft.streaming import requests as request_streams


def _rows(spark, values):
    return spark.createDataFrame(values, "id long, landed string")


def test_each_row_is_new_once(spark, scratch):
    first = _rows(spark, [(1, "a"), (1, "a"), (None, None), (2, "b")])
    second = _rows(spark, [(None, None), (2, "b"), (2, "c"), (3, None)])
    for within in (None, "landed"):
        path = f"{scratch}/{within}"
        assert arrivals.new_rows(first, 0, path, within=within).count() == 3
        for _ in range(2):  # the second time as a replay
            got = arrivals.new_rows(second, 1, path, within=within).collect()
            assert {tuple(r) for r in got} == {(2, "c"), (3, None)} and len(got) == 2


def test_a_key_is_new_once(spark, scratch):
    assert arrivals.new_rows(_rows(spark, [(1, "a"), (1, "b"), (None, "c")]), 0, scratch, key=["id"]).count() == 2
    got = arrivals.new_rows(_rows(spark, [(1, "z"), (None, "z"), (2, "z")]), 1, scratch, key=["id"]).collect()
    assert [tuple(r) for r in got] == [(2, "z")]


def test_small_batches_are_not_spread_over_all_partitions(spark, scratch):
    # Made-up rows: one request each of 300 tenants, one order line each of 300 orders.
    numbers = spark.range(300)
    requests = numbers.selectExpr("id request_id", "timestamp_ntz'2026-01-01 10:00:00' received_at", "concat('t', id) tenant")
    texts = {"order_ref": "concat('R', id)", "line_no": "'1'", "qty": "'2'", "price": "'3.50'"}
    texts |= dict.fromkeys(["ordered_at", "landed_at"], "'2026-01-01 10:00:00'")
    orders = numbers.selectExpr(*[f"{texts.get(c, 'string(null)')} {c}" for c in order_rules.RAW_COLUMNS])

    def clean(stream, out, checkpoint):
        return order_streams.landing_to_trusted(stream, out, f"{out}-quarantine", checkpoint)

    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for name, rows, start in (("requests", requests, request_streams.sessions), ("orders", orders, clean)):
            rows.coalesce(1).write.parquet(f"{scratch}/{name}")
            stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/{name}")
            sinks.run_to_end(start(stream, f"{scratch}/{name}-out", f"{scratch}/{name}-checkpoint"))
            written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}-out")
            assert written.count() == 300 and len(written.inputFiles()) < 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
