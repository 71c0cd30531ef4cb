"""The status history of order lines against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import os
import random

from stagecraft.plans import orders as rules
from stagecraft.streaming import orders as streams
from stagecraft.streaming import sinks

SCHEMA = ", ".join(f"{c} string" for c in rules.RAW_COLUMNS)


def made_up_rows(n):
    """Made-up order rows: few lines and landing times, so that versions clash."""
    rng = random.Random(11)
    rows = []
    for _ in range(n):
        landed = f"2026-03-{rng.randrange(1, 29):02d} 0{rng.randrange(3)}:00:00"
        qty = "abc" if rng.random() < 0.1 else str(rng.randrange(3))
        status = rng.choice(["open", " Shipped", "shipped", None, "returned"])
        rows.append((f"R{rng.randrange(6)}", rng.choice(["1", "01", "2"]), None, None, qty, "1.00", None, status, "01/02/2026", landed, None, None, None, "f"))
    return rows


def expected(rows):
    best = {}
    for row in rows:
        if row[4] == "abc":
            continue
        place = (row[0], int(row[1]), dt.datetime.fromisoformat(row[9]))
        best[place] = max(best.get(place, ()), tuple((v is not None, v or "") for v in row))
    spans = []
    for (ref, line, landed), row in sorted(best.items()):
        status = row[7][1].strip().lower() if row[7][0] else None
        if spans and spans[-1][:2] == [ref, line]:
            if spans[-1][2] == status:
                continue
            spans[-1][4] = landed
        spans.append([ref, line, status, landed, None])
    return {(*span, span[4] is None) for span in spans}


def spans(spark, path):
    rows = streams.read_history(spark, path).collect()
    got = {(r[0], r[1], r[2], r[3].replace(tzinfo=None), r[4] and r[4].replace(tzinfo=None), r[5]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_bulk_load_then_streams(spark, scratch):
    rows = made_up_rows(240)
    path, inbox = os.path.join(scratch, "history"), os.path.join(scratch, "in")

    def stream(checkpoint):
        source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        sinks.run_to_end(streams.maintain_history(source, path, os.path.join(scratch, checkpoint)))

    bulk = spark.createDataFrame(rows[:80], SCHEMA)
    streams.load_history(bulk, path)
    streams.load_history(bulk, path)
    assert spans(spark, path) == expected(rows[:80])
    for end in (120, 200):
        spark.createDataFrame(rows[end - 40 : end], SCHEMA).write.mode("append").parquet(inbox)
        stream("first")
    assert spans(spark, path) == expected(rows[:120] + rows[160:200])
    spark.createDataFrame(rows[120:160] + rows[200:], SCHEMA).write.mode("append").parquet(inbox)
    stream("anew")
    assert spans(spark, path) == expected(rows)


def test_a_late_version_splits_a_span(spark, scratch):
    def row(day, status):
        return ("R1", "1", None, None, "1", "1", None, status, "01/02/2026", f"2026-03-{day:02d} 00:00:00", None, None, None, "f")

    streams.load_history(spark.createDataFrame([row(1, "open"), row(9, "open")], SCHEMA), scratch, "a")
    assert len(spans(spark, scratch)) == 1
    streams.load_history(spark.createDataFrame([row(5, "shipped")], SCHEMA), scratch, "b")
    assert sorted((s[3].day, s[2], s[4] and s[4].day) for s in spans(spark, scratch)) == [(1, "open", 5), (5, "shipped", 9), (9, "open", None)]
