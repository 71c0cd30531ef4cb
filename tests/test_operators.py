"""Stage operators on a tiny hand-made sales table, one test per rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stagecraft.operators import aggregate, calculate, columns, filters, missing, ordering, split
from stagecraft.operators.names import StageError

SALES = [
    ("1", "Oslo", "a-b-c", "9", "2"),
    ("2", "Oslo", "a", "10", "0"),
    ("3", "Rome", "a-", "100", "4"),
    ("4", None, None, None, "5"),
    ("5", None, "b-c", "-7", "3"),
    ("5", None, "b-c", "-7", "3"),
]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, "id string, city string, tags string, qty string, price string")


def ids(df):
    return [r["id"] for r in df.orderBy(F.col("id").cast("int")).collect()]


def test_select_keeps_known_names_in_order(sales):
    assert columns.select_columns(sales, ["city", "nope", "id"]).columns == ["city", "id"]


def test_select_with_no_match_returns_input(sales):
    assert columns.select_columns(sales, ["CITY"]).columns == sales.columns


def test_rename_cascades(sales):
    out = columns.rename_columns(sales, [("city", "x"), ("x", "y")])
    assert out.columns == ["id", "y", "tags", "qty", "price"]


def test_drop_ignores_case_and_unknown(sales):
    assert columns.drop_columns(sales, ["CITY", "nope"]).columns == ["id", "tags", "qty", "price"]


def test_filter_uses_text_order(sales):
    assert ids(filters.row_filter(sales, [("qty", ">", "50")])) == ["1"]


def test_filter_on_integer_column_is_numeric(sales):
    typed = sales.withColumn("qty", F.col("qty").cast("int"))
    assert ids(filters.row_filter(typed, [("qty", ">", "50")])) == ["3"]
    assert ids(filters.row_filter(typed, [("qty", ">", "9.5")])) == ["2", "3"]


def test_filter_skips_unknown_columns(sales):
    assert ids(filters.row_filter(sales, [("city", "!=", "Oslo"), ("nope", "=", "1")])) == ["3"]
    assert filters.row_filter(sales, [("nope", "=", "1")]) is sales


def test_filter_pattern_operators(sales):
    assert ids(filters.row_filter(sales, [("tags", " LIKE ", "a-%")])) == ["1", "3"]
    assert ids(filters.row_filter(sales, [("tags", "not  rlike", "^a")])) == ["5", "5"]


def test_filter_rejects_operators_outside_the_list(sales):
    with pytest.raises(StageError):
        filters.row_filter(sales, [("city", "= 'x' OR 1=1 --", "Oslo")])


def test_filter_values_are_literal(spark):
    # Made up for the test: values that would break SQL text if pasted in.
    df = spark.createDataFrame([("O'Brien",), ("x') OR ('1'='1",), ("a\\b",)], "s string")
    for value in ["O'Brien", "x') OR ('1'='1", "a\\b"]:
        assert [r.s for r in filters.row_filter(df, [("s", "=", value)]).collect()] == [value]


def test_fill_takes_column_type(sales):
    out = missing.fill_missing_values(sales, {"qty": 0})
    assert out.where("id = '4'").first()["qty"] == "0"


def test_fill_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 1.5)], "i int, d double")
    out = missing.fill_missing_values(df, {"d": 0})
    assert [r.d for r in out.orderBy("i").collect()] == [0.0, 0.0, 1.5]


def test_dropna_subset_needs_all_missing(sales):
    assert ids(missing.dropna(sales, ["city", "tags"])) == ["1", "2", "3", "5", "5"]


def test_dropna_whole_row_drops_any_missing(sales):
    assert ids(missing.dropna(sales)) == ["1", "2", "3"]


def test_row_count_shows_null_group_with_zero(sales):
    rows = [(r["city"], r["count"]) for r in aggregate.row_count(sales, "city").collect()]
    assert rows == [("Oslo", 2), ("Rome", 1), (None, 0)]


def test_row_count_of_a_column_named_count(spark):
    df = spark.createDataFrame([("a",), ("a",)], "count string")
    assert aggregate.row_count(df, "count").columns == ["count", "count_count"]


def test_group_data_reads_text_as_numbers(sales):
    out = aggregate.group_data(sales, ["city"], {"qty": ["sum", "count"]})
    assert out.columns == ["city", "qty_sum", "qty_count"]
    got = {r["city"]: (r["qty_sum"], r["qty_count"]) for r in out.collect()}
    assert got == {"Oslo": (19.0, 2), "Rome": (100.0, 1), None: (-14.0, 2)}


def test_group_data_without_keys_is_one_row(sales):
    assert aggregate.group_data(sales, [], {"price": ["max", "nunique"]}).count() == 1


def test_drop_duplicates_whole_row(sales):
    assert aggregate.drop_duplicates(sales).count() == 5


def test_drop_duplicates_by_key_with_order(sales):
    out = aggregate.drop_duplicates(sales, ["city"], order_by=[("id", False)])
    assert ids(out) == ["1", "3", "4"]


def test_sort_directions(sales):
    asc = [r["qty"] for r in ordering.sort_data(sales, ["qty"], "ascending").collect()]
    assert asc == [None, "-7", "-7", "10", "100", "9"]
    desc = [r["qty"] for r in ordering.sort_data(sales, ["qty"], "asc").collect()]
    assert desc == ["9", "100", "10", "-7", "-7", None]


def test_split_keeps_empty_tokens_and_pads(sales):
    out = split.split_column(sales, "tags", "-")
    assert out.columns[-3:] == ["tags_0", "tags_1", "tags_2"]
    got = {r["id"]: (r["tags_0"], r["tags_1"], r["tags_2"]) for r in out.collect()}
    assert got["2"] == ("a", None, None)
    assert got["3"] == ("a", "", None)
    assert got["4"] == (None, None, None)


def test_split_of_empty_table_adds_nothing(sales):
    assert split.split_column(sales.limit(0), "tags", "-").columns == sales.columns


def test_split_of_a_long_value_makes_all_columns(spark):
    wide = spark.createDataFrame([("-".join(["x"] * 1001),)], "tags string")
    assert len(split.split_column(wide, "tags", "-").columns) == 1002


def test_calculate_operations(sales):
    def values(op):
        out = calculate.calculate_column(sales, "v", op, "qty", "price")
        return [r["v"] for r in out.orderBy(F.col("id").cast("int")).collect()]

    assert values("div") == [4.5, None, 25.0, None, pytest.approx(-7 / 3), pytest.approx(-7 / 3)]
    assert values("modulo") == [1.0, None, 0.0, None, -1.0, -1.0]
    assert values("exp") == [81.0, 1.0, 1e8, None, -343.0, -343.0]


def test_calculate_with_literal_fallback(sales):
    out = calculate.calculate_column(sales, "v", "mult", "qty", "price", when=("city", "==", "Oslo"), otherwise="-1")
    assert [r["v"] for r in out.orderBy(F.col("id").cast("int")).collect()] == [18.0, 0.0, -1.0, -1.0, -1.0, -1.0]


def test_calculate_with_column_fallback_is_text(sales):
    out = calculate.calculate_column(sales, "v", "mult", "qty", "price", when=("city", "==", "Oslo"), otherwise="id")
    assert [r["v"] for r in out.orderBy(F.col("id").cast("int")).collect()] == ["18.0", "0.0", "3", "4", "5", "5"]


def test_awkward_names_work_everywhere(spark):
    df = spark.createDataFrame([("1", "x", "s", "c", "n")], "`order id` string, `a.b` string, size string, split_col string, count string")
    assert columns.select_columns(df, ["a.b", "order id"]).columns == ["a.b", "order id"]
    assert filters.row_filter(df, [("a.b", "=", "x")]).count() == 1
    out = split.split_column(df, "a.b", "-")
    assert "size" in out.columns and "split_col" in out.columns and "a.b_0" in out.columns
    assert aggregate.row_count(df, "count").columns == ["count", "count_count"]


def test_drop_duplicates_mixed_directions_matches_a_sort(spark):
    import math
    import random

    rng = random.Random(11)
    rows = []
    for i in range(400):
        key = rng.choice(["a", "b", None])
        a = rng.choice([None, 1, 2, 3])
        b = rng.choice([None, 0.5, 2.5, float("nan")])
        c = rng.choice(["x", "y", None])
        rows.append((key, a, b, c, i % 7))
    df = spark.createDataFrame(rows, "k string, a int, b double, c string, d int")
    out = aggregate.drop_duplicates(df, ["k"], order_by=[("a", True), ("b", False), ("c", True)])

    def rank(value, descending):
        # Spark order: NULL first ascending / last descending; NaN above every number.
        if value is None:
            return (0,) if not descending else (2,)
        v = (1, math.inf if isinstance(value, float) and math.isnan(value) else value)
        return v if not descending else (1, _Desc(v[1]))

    def nulls_low(v):
        return (0, 0) if v is None else (1, math.inf if isinstance(v, float) and math.isnan(v) else v)

    expected = {}
    for r in rows:
        order = (rank(r[1], True), rank(r[2], False), rank(r[3], True), tuple(nulls_low(v) for v in r))
        if r[0] not in expected or order < expected[r[0]][0]:
            expected[r[0]] = (order, r)
    got = sorted((tuple(r) for r in out.collect()), key=str)
    want = sorted((v[1] for v in expected.values()), key=str)
    assert [str(x) for x in got] == [str(x) for x in want]


class _Desc:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v
