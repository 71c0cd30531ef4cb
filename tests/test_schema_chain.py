"""Derived schemas agree with the schemas Spark computes by applying the
same stages to an empty table with the dataset's header."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from stagecraft.plans.schema_chain import chain, header_schema
from stagecraft.plans.stages import apply_stages, stage

HEADER = "order_ref,line_no,city,tags,qty,price,status,ordered_at"

DOCUMENTS = [
    [stage("row_filter", columns=["qty"], filters=[">"], values=["5"]), stage("select_columns", columns=["city", "qty", "nope"])],
    [stage("rename_column", columns=["city", "x"], values=["x", "y"]), stage("drop_columns", columns=["TAGS"])],
    [stage("group_data", columns=["status"], values={"qty": ["sum", "count"], "price": ["max"]})],
    [stage("row_count", columns=["city"])],
    [stage("calculate_column", columns=["v"], filters=["div"], values=["price", "qty"],
           limitations={"columns": ["qty"], "filters": [">="], "values": ["25"], "fallback": ["price"]})],
    [stage("calculate_column", columns=["qty"], filters=["mult"], values=["price", "qty"])],
    [stage("fill_missing_values", columns=["city"], values=["x"]), stage("dropna", columns=["None"]),
     stage("drop_duplicates", columns=["order_ref"]), stage("sort_data", columns=["city"], filters=["asc"])],
]


@pytest.mark.parametrize("stages", DOCUMENTS)
def test_chain_matches_spark(spark, stages):
    start = header_schema(HEADER)
    empty = spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n, _ in start]))
    body = json.dumps({"data_id": "x", "stages": stages})
    rows = chain(1, body, start)
    assert all(r["error"] is None for r in rows)
    out = apply_stages(empty, stages)
    assert list(zip(rows[-1]["columns"], rows[-1]["types"])) == [(f.name, f.dataType.simpleString()) for f in out.schema.fields]


def test_chain_stops_at_first_failure():
    body = json.dumps({"stages": [stage("sort_data", columns=["nope"], filters=["ascending"]), stage("empty_handover")]})
    rows = chain(7, body, header_schema(HEADER))
    assert rows[0]["error"] == "unknown column 'nope'"
    assert rows[1]["error"] == "stage 0 failed"


def test_header_names_are_repaired():
    assert [n for n, _ in header_schema("a,A,,b.c")] == ["a0", "A1", "_c2", "b.c"]


def test_unparsable_bodies_give_no_rows():
    # Made up for the test: a truncated request body.
    assert chain(1, '{"stages": [', header_schema(HEADER)) == []
