"""Readers, dataset paths and promotion, on small files written here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from stagecraft.sources import lines, paths, readers, sinks

RAGGED = 'id,name,amount\n1,ann,9\n2,bob\n3,cy,10,extra\n4,,100\n5,"d,e",abc\n6,"",7\n'


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write(text)


def test_csv_keeps_ragged_rows(spark, scratch):
    _write(scratch, "a.csv", RAGGED)
    rows = {r["id"]: (r["name"], r["amount"]) for r in readers.scan_csv(spark, f"{scratch}/a.csv").collect()}
    assert len(rows) == 6
    assert rows["2"] == ("bob", None)
    assert rows["3"] == ("cy", "10")
    assert rows["4"][0] is None and rows["6"][0] is None
    assert rows["5"][0] == "d,e"


def test_csv_drop_malformed_does_not_depend_on_columns(spark, scratch):
    _write(scratch, "a.csv", RAGGED)
    df = readers.scan_csv_drop_malformed(spark, f"{scratch}/a.csv")
    assert sorted(r["id"] for r in df.collect()) == ["1", "4", "5", "6"]
    assert df.count() == 4
    assert df.select("amount").count() == 4


def test_csv_doubled_quotes(spark, scratch):
    _write(scratch, "q.csv", 'a,b\r\n"say ""hi""",x\r\n\r\n')
    assert [tuple(r) for r in readers.scan_csv(spark, f"{scratch}/q.csv").collect()] == [('say "hi"', "x")]


def test_json_lines_quarantine(spark, scratch):
    # Made up for the test: one good line, one truncated, one with extra keys.
    _write(scratch, "e.json", '{"event_id": 1, "kind": "Buy"}\n{"event_id": 2, "ki\n{"event_id": 3, "x": 1, "props": {"ref": "p"}}\n')
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("kind", T.StringType()),
                           T.StructField("props", T.StructType([T.StructField("ref", T.StringType())]))])
    rows = sorted((r["event_id"], r["kind"], r["props"] and r["props"]["ref"]) for r in readers.scan_json(spark, scratch, schema).collect())
    assert rows == [(1, "Buy", None), (3, None, "p")]
    bad = readers.json_quarantine(spark, scratch).collect()
    assert [(r["location"], r["line_no"]) for r in bad] == [("e.json", 2)]


def test_numbered_lines(spark, scratch):
    _write(os.path.join(scratch, "d"), "f.txt", "a\n\nc\r\nd")
    got = [(r["location"], r["line_no"], r["line"]) for r in lines.numbered_lines(spark, scratch).orderBy("line_no").collect()]
    assert got == [("d/f.txt", 1, "a"), ("d/f.txt", 2, ""), ("d/f.txt", 3, "c"), ("d/f.txt", 4, "d")]


def test_reader_by_suffix(spark, scratch):
    assert readers.reader_for("x/a.csv") == "csv"
    assert readers.reader_for("x/a.JSON") == "none"
    assert readers.reader_for("x/") == "parquet"
    with pytest.raises(readers.UnsupportedPath):
        readers.read_path(spark, f"{scratch}/notes.txt")


@pytest.mark.parametrize(
    "data_id,landing,trusted",
    [
        ("/t1/landing/sales", "/r/landing/sales/", "/r/trusted/sales/"),
        ("t1/landing/sales", "/r/landing/sales/", "/r/trusted/sales/"),
        ("/t1//landing/mnt/sales/", "/r/landing/sales/", "/r/trusted/sales/"),
        ("/t1/Landing/sales", "/r/Landing/sales/", None),
        ("/t1/landing/segmnt/x", "/r/landing/segmnt/x/", "/r/trusted/segmnt/x/"),
        ("/t1/landing/../trusted/x", None, None),
        ("/t1", None, None),
    ],
)
def test_zone_paths(spark, data_id, landing, trusted):
    assert paths.zone_paths("/r", data_id) == (landing, trusted)
    df = spark.createDataFrame([(1, data_id)], "dataset_id long, data_id string")
    row = paths.resolve_paths(df, "/r").first()
    assert (row["landing_path"], row["trusted_path"]) == (landing, trusted)
    assert row["valid"] == (landing is not None)


def test_promotion_refuses_and_protects(spark, scratch):
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(sinks.PromotionRefused):
        sinks.promote_to_trusted(df, scratch, "/t1/trusted/x")
    target = sinks.promote_to_trusted(df, scratch, "/t1/landing/x")
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(Exception):
        sinks.promote_to_trusted(df, scratch, "/t1/landing/x")
    sinks.promote_to_trusted(df.union(df), scratch, "/t1/landing/x", mode="overwrite")
    assert spark.read.parquet(target).count() == 2
