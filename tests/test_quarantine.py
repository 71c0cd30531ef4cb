"""What jobs set aside, read back and compared with hand-made rows."""

from __future__ import annotations

import json
import os

from stagecraft.jobs.order_jobs import merge_landed_orders
from stagecraft.jobs.request_jobs import store_checked_requests
from stagecraft.plans.orders import RAW_COLUMNS
from stagecraft.sources import trusted
from stagecraft.sources.readers import load_json


def test_invalid_requests(spark, scratch):
    def body(kind, **params):
        return json.dumps({"data_id": "/t1/landing/x", "stages": [{"attribute": {"type": kind, "status": "update", "params": params}}]})

    bodies = {
        1: body("dropna", columns=["a"]),
        2: body("pivot_table"),
        3: body("row_filter", columns=["a"], filters=["="], values=[]),
        4: '{"data_id": "/t1/lan',
        5: '{"stage": []}',
        6: body("row_filter", columns=["a"], filters=["= 1 OR 1="], values=["b"]),
    }
    rows = [(i, "t1", text) for i, text in bodies.items()]
    log = spark.createDataFrame([*rows, rows[1]], "request_id long, tenant string, body string")
    store_checked_requests(log, f"{scratch}/out")
    quarantine = spark.read.parquet(f"{scratch}/out/is_valid=false").select("request_id", "reason", "body").collect()
    reasons = {2: "unknown_type", 3: "unequal_lists", 4: "malformed_json", 5: "missing_stages", 6: "bad_operator"}
    assert {tuple(r) for r in quarantine} == {(i, reason, bodies[i]) for i, reason in reasons.items()}
    assert [r["request_id"] for r in spark.read.parquet(f"{scratch}/out/is_valid=true").collect()] == [1]


def test_rejected_order_lines(spark, scratch):
    good = ("R1", "1", "Oslo", None, "2", "3.50", None, "open", "01/02/2026", "2026-02-01 10:00:00", None, None, None, "f")
    bad_qty, bad_price = (*good[:4], "abc", *good[5:]), (*good[:5], "n/a", *good[6:])
    raw = spark.createDataFrame([good, good, bad_qty, bad_qty, bad_price], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    merge_landed_orders(raw, f"{scratch}/table", f"{scratch}/quarantine")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {(*bad_qty, "qty"), (*bad_price, "price")}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
    assert trusted.read_current(spark, f"{scratch}/table").count() == 1


def test_broken_json_lines(spark, scratch):
    os.makedirs(f"{scratch}/in/d")
    with open(f"{scratch}/in/d/a.json", "w") as file:
        # made up for the test: the second line is cut off, the third is no object
        file.write('{"n": 1}\n{"n": 2, "x\n[3]\n\n{"n": 4}\n')
    rows = load_json(spark, f"{scratch}/in", spark.createDataFrame([], "n long").schema, f"{scratch}/quarantine")
    assert sorted(r["n"] for r in rows.collect()) == [1, 4]
    bad = spark.read.parquet(f"{scratch}/quarantine").orderBy("line_no").collect()
    assert [tuple(r) for r in bad] == [("d/a.json", 2, '{"n": 2, "x'), ("d/a.json", 3, "[3]")]
