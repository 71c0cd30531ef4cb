"""CSV files converted to JSON Lines, and wide splits, on hand-made rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from stagecraft.operators.split import split_column, split_report, write_split
from stagecraft.sources.conversion import converted_columns, write_csv_as_json

FILES = {
    "/t1/landing/a/1.csv": ["order id,a.b,Size,size,\r", 'x,"1,5",,"say ""hi""",9,extra\r', "", "x,é"],
    "/t1/landing/a/2.csv": ["only header"],
    "/t1/landing/a/notes.txt": ["a,b", "1,2"],
}


def test_csv_as_json(spark, scratch):
    rows = [(path, i, line) for path, text in FILES.items() for i, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    write_csv_as_json(lines, f"{scratch}/json")
    one, two = list(FILES)[:2]
    stored = spark.read.json(f"{scratch}/json/file_path=*1.csv")
    assert set(stored.columns) == {"order id", "a.b", "Size2", "size3", "_c4"}
    assert {tuple(r) for r in converted_columns(lines, f"{scratch}/json").collect()} == {
        (one, 0, "order id", 2, 2, 1, "x", "x"),
        (one, 1, "a.b", 2, 2, 2, "1,5", "é"),
        (one, 2, "Size2", 2, 0, 0, None, None),
        (one, 3, "size3", 2, 1, 1, 'say "hi"', 'say "hi"'),
        (one, 4, "_c4", 2, 1, 1, "9", "9"),
        (two, 0, "only header", 0, 0, 0, None, None),
    }


def test_split_into_thousands_of_columns(spark, scratch):
    notes = [" ".join(f"w{i % 7}" for i in range(2500)), "a  b", "   ", "", None, "a"]
    df = spark.createDataFrame([(n,) for n in notes], "note string")
    split_column(df, "note", " ").write.parquet(f"{scratch}/wide")
    wide = spark.read.parquet(f"{scratch}/wide")
    assert len(wide.columns) == 2501
    rows, report = wide.collect(), split_report(df, "note", " ").orderBy("position").collect()
    assert [r["column_name"] for r in report] == wide.columns[1:]
    for r in report:
        values = [row[r["column_name"]] for row in rows if row[r["column_name"]] is not None]
        assert (r["n_filled"], r["n_distinct"]) == (len(values), len(set(values)))
    assert split_report(df.where("note is null"), "note", " ").count() == 0


def test_split_table_stores_few_empty_cells(spark, scratch):
    """One long value does not make every other row as wide in the files."""
    notes = [" ".join(["w"] * 1200), " ".join(["v"] * 100), *["a  b", "   ", "", None, "a", "a"] * 50]
    df = spark.createDataFrame([(n, "old", i % 9) for i, n in enumerate(notes)], "note string, note_70 string, id int")
    write_split(df, "note", " ", f"{scratch}/wide")
    stored, expected = spark.read.parquet(f"{scratch}/wide"), split_column(df, "note", " ")
    assert stored.schema == expected.schema
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, expected.collect()))
    files = [pq.read_metadata(f) for f in Path(f"{scratch}/wide").glob("part-*")]
    assert max(f.num_columns for f in files) == len(expected.columns)
    assert sum(f.num_rows * f.num_columns for f in files) < 30 * len(notes)


def test_split_table_without_values(spark, scratch):
    rows = spark.createDataFrame([(None, 1), (None, 1)], "note string, id int")
    for name, df in {"nulls": rows, "empty": rows.limit(0)}.items():
        write_split(df, "note", " ", f"{scratch}/{name}")
        assert spark.read.parquet(f"{scratch}/{name}").collect() == df.collect()
