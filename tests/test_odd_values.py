"""Odd names, numbers and times in made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from stagecraft.functions.numbers import DIGITS_PATTERN
from stagecraft.jobs import order_jobs, stage_jobs
from stagecraft.operators.filters import row_filter
from stagecraft.plans.orders import trim_nfc
from stagecraft.sources.readers import json_quarantine, scan_json


@pytest.fixture()
def other_time_zone():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_time_filters_follow_the_session(spark, other_time_zone):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = spark.sql("select timestamp'2026-01-01 10:00:00' as t, timestamp_ntz'2026-01-01 10:00:00' as n, 1000 as i")
        for column in ("t", "n"):
            assert row_filter(rows, [(column, "=", "2026-01-01 10:00:00")]).count() == 1
        assert row_filter(rows, [("i", "=", "1_000")]).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_final_line_breaks_are_white_space(spark):
    row = spark.range(1).select(F.lit("3\n").rlike(DIGITS_PATTERN), trim_nfc(F.lit("Oslo\n"))).first()
    assert tuple(row) == (False, "Oslo")


def test_json_names_with_spaces_and_only_json_lines_in_quarantine(spark, scratch):
    os.makedirs(f"{scratch}/files")
    for name, text in (("a.json", '{"order id": 7}\n{"order'), ("b.csv", "order id\n7")):
        with open(f"{scratch}/files/{name}", "w") as file:
            file.write(text)
    schema = spark.createDataFrame([], "`order id` long").schema
    assert [r["order id"] for r in scan_json(spark, f"{scratch}/files", schema).collect()] == [7]
    assert [tuple(r) for r in json_quarantine(spark, f"{scratch}/files").collect()] == [("a.json", 2, '{"order')]


def test_line_numbers_of_any_length(spark, scratch):
    rows = [("r", n, "2026-01-01 00:00:00") for n in ("1", "01", "9" * 40, "0" + "9" * 40, "x")]
    spark.createDataFrame(rows, "order_ref string, line_no string, landed_at string").write.parquet(f"{scratch}/landed_orders.parquet")
    row = order_jobs.order_arrivals(spark, scratch).first()
    assert (row["n_rows"], row["n_lines"], row["first_landed_at"]) == (5, 2, dt.datetime(2026, 1, 1))


def test_a_sample_does_not_depend_on_file_splits(spark, tables_dir):
    size, counts = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    for part in (size, "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
        rows = stage_jobs.sampled_orders(spark, tables_dir, 0.05)
        counts.append(rows.agg(F.count("*"), F.sum(F.xxhash64("order_ref", "line_no").cast("decimal(38,0)"))).first())
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert counts[0] == counts[1] and counts[0][0] > 0
