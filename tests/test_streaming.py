"""Streaming semantics on small made-up streams fed in two batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from stagecraft.plans import orders as order_rules
from stagecraft.sources import trusted
from stagecraft.streaming import orders as order_streams
from stagecraft.streaming import readings as reading_streams
from stagecraft.streaming import requests as request_streams
from stagecraft.streaming import sinks

READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_ref", T.StringType()),
        T.StructField("read_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("data_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def _t(hh, mm=0):
    return dt.datetime(2026, 1, 1, hh, mm)


def _feed(spark, scratch, schema, batches, start_query):
    inbox, out, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        sinks.run_to_end(start_query(stream, out, ckpt))
    return out


def test_corrections_replace_values_in_their_window(spark, scratch):
    batches = [
        [(1, "d", _t(10, 5), _t(10, 6), 1.0), (2, "d", _t(10, 7), _t(10, 8), 3.0)],
        [(1, "d", _t(10, 5), _t(11, 0), 5.0), (2, "d", _t(10, 7), _t(10, 8), 3.0), (3, "d", _t(10, 9), _t(12, 0), None)],
    ]
    out = _feed(spark, scratch, READING_SCHEMA, batches, reading_streams.window_stats)
    rows = reading_streams.read_window_stats(spark, out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["hour"], r["n_readings"], r["n_values"], r["mean_value"], r["max_value"]) == (_t(10), 3, 2, 4.0, 5.0)


def test_corrections_in_a_busy_window(spark, scratch):
    # Made-up readings: one meter-hour with many readings, some corrected in
    # the second batch, one NULL and one NaN value.
    first = [(i, "d", _t(10, i % 60), _t(10, 59), float(i)) for i in range(200)]
    first += [(500, "d", _t(10, 1), _t(10, 59), None), (501, "d", _t(10, 2), _t(10, 59), float("nan"))]
    second = [(i, "d", _t(10, i % 60), _t(11, 30), float(i) + 1000) for i in range(0, 200, 7)]
    second += [(3, "d", _t(10, 3), _t(10, 59), 3.0), (900, "e", _t(10, 9), _t(10, 9), 2.5)]
    out = _feed(spark, scratch, READING_SCHEMA, [first, second], reading_streams.window_stats)
    latest = {i: float(i) for i in range(200)}
    latest.update({i: float(i) + 1000 for i in range(0, 200, 7)})
    values = list(latest.values())
    rows = {r["device_ref"]: r for r in reading_streams.read_window_stats(spark, out).collect()}
    d = rows["d"]
    assert (d["n_readings"], d["n_values"], d["min_value"], d["max_value"]) == (202, 200, min(values), max(values))
    assert abs(d["mean_value"] - sum(values) / len(values)) < 1e-9
    assert (rows["e"]["n_readings"], rows["e"]["mean_value"]) == (1, 2.5)


def test_a_corrected_hour_leaves_the_former_one(spark, scratch):
    batches = [
        [(1, "d", _t(10, 5), _t(10, 6), 1.0), (2, "d", _t(12), _t(12), 3.0)],
        [(1, "e", _t(11, 5), _t(12, 0), 5.0)],
        [(1, "d", _t(10, 5), _t(10, 6), 1.0)],
    ]
    out = _feed(spark, scratch, READING_SCHEMA, batches, reading_streams.window_stats)
    rows = {(r["device_ref"], r["hour"]): r["mean_value"] for r in reading_streams.read_window_stats(spark, out).collect()}
    assert rows == {("e", _t(11)): 5.0, ("d", _t(12)): 3.0}


def test_readings_months_late_count(spark, scratch):
    later = dt.datetime(2026, 6, 1, 10, 5)
    batches = [
        [(1, "d", later, later, 1.0)],
        [(2, "d", _t(10, 5), later, 4.0), (3, "d", _t(10, 7), later, 6.0)],
        [(2, "d", _t(10, 5), later + dt.timedelta(hours=1), 8.0)],
    ]

    out = _feed(spark, scratch, READING_SCHEMA, batches, reading_streams.window_stats)
    rows = {r["hour"]: (r["n_readings"], r["mean_value"]) for r in reading_streams.read_window_stats(spark, out).collect()}
    assert rows == {dt.datetime(2026, 6, 1, 10): (1, 1.0), _t(10): (2, 7.0)}


def test_short_lateness_bound_drops_late_readings(spark, scratch):
    batches = [
        [(1, "d", _t(10, 5), _t(10, 6), 1.0), (2, "d", _t(12, 30), _t(12, 31), 2.0)],
        [(3, "d", _t(10, 10), _t(12, 40), 7.0)],
    ]
    out = _feed(spark, scratch, READING_SCHEMA, batches, reading_streams.closed_window_stats)
    rows = {r["hour"]: r["n_readings"] for r in sinks.latest_per_key(spark, out, ["device_ref", "hour"]).collect()}
    assert rows == {_t(10): 1, _t(12): 1}


def test_late_request_bridges_two_sessions(spark, scratch):
    body = '{"stages": []}'
    batches = [
        [(1, _t(10, 0), "t1", "x", body), (2, _t(10, 50), "t1", "x", body), (3, _t(9, 0), "t2", "x", body)],
        [(4, _t(10, 25), "t1", "x", body), (2, _t(10, 50), "t1", "x", body)],
    ]
    out = _feed(spark, scratch, REQUEST_SCHEMA, batches, request_streams.sessions)
    rows = sorted(tuple(r) for r in request_streams.read_sessions(spark, out).collect())
    assert rows == [("t1", _t(10, 0), _t(10, 50), 3), ("t2", _t(9, 0), _t(9, 0), 1)]


def test_exact_gap_continues_a_session(spark, scratch):
    body = "{}"
    batches = [[(1, _t(10, 0), "t", "x", body), (2, _t(10, 30), "t", "x", body), (3, _t(11, 1), "t", "x", body)]]
    out = _feed(spark, scratch, REQUEST_SCHEMA, batches, request_streams.sessions)
    rows = sorted((r["session_start"], r["n_requests"]) for r in request_streams.read_sessions(spark, out).collect())
    assert rows == [(_t(10, 0), 2), (_t(11, 1), 1)]


def test_repeated_log_rows_are_dropped_across_batches(spark, scratch):
    body = "{}"
    batches = [[(1, _t(10), "t", "x", body), (2, _t(10, 1), "t", "x", body)], [(1, _t(10), "t", "x", body), (3, _t(10, 2), "t", "x", body)]]
    out = _feed(spark, scratch, REQUEST_SCHEMA, batches, request_streams.dedupe_to)
    assert sorted(r["request_id"] for r in sinks.read_appended(spark, out).collect()) == [1, 2, 3]


def test_a_second_stream_adds_to_what_the_first_wrote(spark, scratch):
    one = spark.createDataFrame([(1, _t(10), "t", "x", "{}")], REQUEST_SCHEMA)
    two = spark.createDataFrame([(2, _t(12), "t", "x", "{}")], REQUEST_SCHEMA)
    log, table = f"{scratch}/log", f"{scratch}/sessions"
    for name, rows in (("one", one), ("two", two)):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        for start, out in ((request_streams.dedupe_to, log), (request_streams.sessions, table)):
            stream = spark.readStream.schema(REQUEST_SCHEMA).parquet(f"{scratch}/{name}")
            sinks.run_to_end(start(stream, out, f"{out}-checkpoint-{name}"))
    assert sorted(r["request_id"] for r in sinks.read_appended(spark, log).collect()) == [1, 2]
    assert sorted(r["session_start"] for r in request_streams.read_sessions(spark, table).collect()) == [_t(10), _t(12)]


def test_a_stream_adds_to_a_table_that_a_merge_began(spark, scratch, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/landed_orders.parquet")
    valid = order_rules.valid_versions(raw)
    first = valid.agg({"order_ref": "min"}).first()[0]
    trusted.merge_versions(spark, valid.where(valid["order_ref"] == first), f"{scratch}/table")
    raw.where(raw["order_ref"] != first).coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(raw.schema).parquet(f"{scratch}/in")
    sinks.run_to_end(order_streams.upsert_trusted(stream, f"{scratch}/table", f"{scratch}/checkpoint"))
    assert trusted.committed_versions(spark, f"{scratch}/table") == [1, 2]
    assert trusted.read_current(spark, f"{scratch}/table").count() == order_rules.current_lines(valid).count()


def test_requests_logged_weeks_late_are_neither_lost_nor_repeated(spark, scratch):
    body = "{}"
    later = dt.datetime(2026, 3, 1, 12)
    batches = [
        [(1, later, "t", "x", body), (2, later + dt.timedelta(minutes=1), "t", "x", body)],
        # Request 3 and a repeat of request 4 are logged two months behind
        # the newest row; request 4 itself came first in this batch.
        [(4, _t(9), "t", "x", body), (3, _t(8), "t", "x", body)],
        [(4, _t(9), "t", "x", body), (1, later, "t", "x", body)],
    ]
    out = _feed(spark, scratch, REQUEST_SCHEMA, batches, request_streams.dedupe_to)
    assert sorted(r["request_id"] for r in sinks.read_appended(spark, out).collect()) == [1, 2, 3, 4]


def test_a_lateness_bound_drops_rows_behind_the_watermark(spark, scratch):
    body = "{}"
    later = dt.datetime(2026, 3, 1, 12)
    batches = [[(1, later, "t", "x", body)], [(2, _t(8), "t", "x", body), (3, later, "t", "x", body)]]

    def bounded(stream, out, ckpt):
        return request_streams.dedupe_to(stream, out, ckpt, delay="7 hours")

    out = _feed(spark, scratch, REQUEST_SCHEMA, batches, bounded)
    assert sorted(r["request_id"] for r in sinks.read_appended(spark, out).collect()) == [1, 3]


def _python_sessions(rows, gap_minutes):
    by_tenant = {}
    for _, at, tenant, _, _ in rows:
        by_tenant.setdefault(tenant, []).append(at)
    out = []
    for tenant, times in by_tenant.items():
        times.sort()
        start = end = times[0]
        n = 1
        for at in times[1:]:
            if at - end > dt.timedelta(minutes=gap_minutes):
                out.append((tenant, start, end, n))
                start, n = at, 0
            end = at
            n += 1
        out.append((tenant, start, end, n))
    return sorted(out)


def test_session_deltas_and_compaction_match_one_fold(spark, scratch):
    body = "{}"
    # Late rows in later batches bridge, extend and split-then-join sessions.
    minutes = [[0, 40, 200, 310], [20, 95, 150, 400], [70, 120, 260, 285, 365], [5, 330, 460]]
    batches, seen, rid = [], [], 0
    for batch in minutes:
        rows = []
        for m in batch:
            for tenant in ("a", "b"):
                rid += 1
                rows.append((rid, _t(8) + dt.timedelta(minutes=m + (3 if tenant == "b" else 0)), tenant, "x", body))
        batches.append(rows)
        seen.extend(rows)

    def start(stream, out, ckpt):
        return request_streams.sessions(stream, out, ckpt, compact_after=2)

    out = _feed(spark, scratch, REQUEST_SCHEMA, batches, start)
    assert trusted.pending_deltas(spark, out) < 2
    rows = sorted(tuple(r) for r in request_streams.read_sessions(spark, out).collect())
    assert rows == _python_sessions(seen, 30)


def _python_fold(intervals, gap_minutes):
    out = []
    for tenant in sorted({t for t, _, _, _ in intervals}):
        rows = sorted((s, e, n) for t, s, e, n in intervals if t == tenant)
        cur = None
        for s, e, n in rows:
            if cur is None or s - cur[1] > dt.timedelta(minutes=gap_minutes):
                if cur is not None:
                    out.append((tenant, *cur))
                cur = [s, e, n]
            else:
                cur = [cur[0], max(cur[1], e), cur[2] + n]
        out.append((tenant, *cur))
    return sorted(tuple(r) for r in out)


def test_fold_of_long_intervals_matches_a_sequential_fold(spark):
    import random

    rng = random.Random(7)
    intervals = []
    for tenant in ("a", "b", "c"):
        for _ in range(60):
            start = _t(0) + dt.timedelta(minutes=rng.randrange(0, 2000))
            # Some intervals span many gap-wide buckets.
            length = dt.timedelta(minutes=rng.choice([0, 0, 5, 90, 400]))
            intervals.append((tenant, start, start + length, rng.randrange(1, 4)))
    schema = "tenant string, session_start timestamp_ntz, session_end timestamp_ntz, n_requests bigint"
    got = request_streams.fold_sessions(spark.createDataFrame(intervals, schema), 1800).collect()
    assert sorted(tuple(r) for r in got) == _python_fold(intervals, 30)
