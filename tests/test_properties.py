"""Property tests: idempotence, conservation of counts and independence of
the partitioning, on generated small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagecraft.operators import aggregate, filters, missing

TEXT = st.one_of(st.none(), st.sampled_from(["", " a", "a", "A", "10", "9", "é", "é", "-7", "x'y"]))
ROWS = st.lists(st.tuples(TEXT, TEXT), min_size=0, max_size=30)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows, parts=1):
    return spark.createDataFrame(rows, "a string, b string").repartition(parts)


def _multiset(df):
    return Counter(map(tuple, df.collect()))


@SETTINGS
@given(rows=ROWS, value=TEXT.filter(lambda v: v is not None))
def test_filter_is_idempotent(spark, rows, value):
    df = _df(spark, rows)
    once = filters.row_filter(df, [("a", ">=", value)])
    assert _multiset(filters.row_filter(once, [("a", ">=", value)])) == _multiset(once)


@SETTINGS
@given(rows=ROWS)
def test_fill_and_distinct_are_idempotent(spark, rows):
    df = _df(spark, rows)
    filled = missing.fill_missing_values(df, {"a": "z"})
    assert _multiset(missing.fill_missing_values(filled, {"a": "z"})) == _multiset(filled)
    distinct = aggregate.drop_duplicates(df)
    assert _multiset(aggregate.drop_duplicates(distinct)) == _multiset(distinct)


@SETTINGS
@given(rows=ROWS)
def test_row_counts_sum_to_non_null_rows(spark, rows):
    counted = aggregate.row_count(_df(spark, rows), "a").collect()
    assert sum(r["count"] for r in counted) == sum(1 for a, _ in rows if a is not None)
    assert len(counted) == len({a for a, _ in rows})


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    one, many = _df(spark, rows, 1), _df(spark, rows, parts)
    by_key = [("b", True)]
    assert _multiset(aggregate.drop_duplicates(one, ["a"], by_key)) == _multiset(aggregate.drop_duplicates(many, ["a"], by_key))
    assert _multiset(aggregate.group_data(one, ["a"], {"b": ["count", "nunique", "max"]})) == _multiset(
        aggregate.group_data(many, ["a"], {"b": ["count", "nunique", "max"]})
    )
