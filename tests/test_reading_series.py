"""Daily series and late arrivals against plain Python, on made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

from stagecraft.plans import readings as rules
from stagecraft.streaming import readings as streams
from stagecraft.streaming import sinks

SCHEMA = "reading_id long, device_ref string, read_at timestamp_ntz, ingested_at timestamp_ntz, value double"
START = dt.datetime(2026, 3, 1)


def made_up_readings(n):
    """One meter has most of the readings; some days have none."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        read = START + dt.timedelta(days=rng.choice([0, 1, 4, 5, 11]), minutes=rng.randrange(0, 1440, 20))
        arrived = read + dt.timedelta(minutes=rng.choice([0, 1, 5, 300, 9000]))
        value = rng.choice([None, math.nan, math.inf, 1.5, 2.5, 3.5])
        rows.append((i, rng.choice(["busy"] * 9 + ["a", "b"]), read, arrived, value))
    return rows + [(n, "silent", START, START, None), (n + 1, "silent", START + dt.timedelta(days=2), START, math.nan)]


def test_daily_series(spark):
    rows = made_up_readings(300)
    want = set()
    for meter in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == meter]
        day, last = min(r[2] for r in mine).date(), max(r[2] for r in mine).date()
        while day <= last:
            known = [(r[2], r[0], r[4]) for r in mine if r[2].date() <= day and r[4] is not None and not math.isnan(r[4])]
            at, _, value = max(known, default=(None, None, None))
            want.add((meter, day, sum(r[2].date() == day for r in mine), value, at is not None and at.date() < day))
            day += dt.timedelta(days=1)
    got = rules.daily_series(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_late_arrivals_do_not_depend_on_batches(spark, scratch):
    rows = made_up_readings(300)
    rows += rows[:20]
    arrived, dropped = Counter(), Counter()
    for _, meter, read, at, _ in rows:
        hour = read.replace(minute=0)
        newest = max((r[2] for r in rows if r[3] < at), default=None)
        arrived[meter, hour] += 1
        dropped[meter, hour] += newest is not None and hour + dt.timedelta(hours=2) <= newest
    want = {(*key, n, dropped[key]) for key, n in arrived.items()}
    assert {tuple(r) for r in rules.late_counts(rules.arrivals(spark.createDataFrame(rows, SCHEMA))).collect()} == want
    random.Random(1).shuffle(rows)
    for part in (rows[:50], rows[50:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "in"))
        stream = spark.readStream.schema(SCHEMA).parquet(os.path.join(scratch, "in"))
        sinks.run_to_end(streams.record_arrivals(stream, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")))
    assert {tuple(r) for r in streams.late_arrivals(spark, os.path.join(scratch, "out")).collect()} == want
