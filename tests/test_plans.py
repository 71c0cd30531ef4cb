"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from stagecraft.jobs import order_jobs, reading_jobs, request_jobs, stage_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_filter_reaches_parquet_scan(spark, tables_dir):
    plan = _plan(stage_jobs.typed_readings_filter(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(value), IsNotNull(unit), IsNotNull(ok), GreaterThan(value,100.5)" in plan


def test_text_filter_reaches_parquet_scan(spark, tables_dir):
    plan = _plan(stage_jobs.text_order_filter(spark, tables_dir))
    assert "GreaterThan(qty,50)" in plan and "Not(EqualTo(status,shipped))" in plan


def test_projection_prunes_the_scan(spark, tables_dir):
    plan = _plan(stage_jobs.shipped_revenue(spark, tables_dir))
    assert "ReadSchema: struct<order_ref:string,city:string,qty:string,price:string,status:string>" in plan


def test_top_k_is_fused(spark, tables_dir):
    plan = _plan(stage_jobs.top_billed_readings(spark, tables_dir))
    assert "TakeOrderedAndProject(limit=1000" in plan


def test_latest_versions_reduce_before_the_shuffle(spark, tables_dir):
    for df in (stage_jobs.latest_order_lines(spark, tables_dir), reading_jobs.latest_readings(spark, tables_dir)):
        plan = _plan(df)
        assert "partial_max(struct(" in plan
        assert "Window" not in plan


def test_core_jobs_run_no_python(spark, tables_dir):
    jobs = [
        stage_jobs.shipped_revenue,
        stage_jobs.status_aggregates,
        stage_jobs.order_arithmetic,
        stage_jobs.pattern_filter,
        order_jobs.repeats_by_file,
        request_jobs.request_validation,
        reading_jobs.hourly_device_stats,
    ]
    for job in jobs:
        plan = _plan(job(spark, tables_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_order_cleaning_and_merges_run_no_python(spark, tables_dir):
    for job in (order_jobs.clean_orders, order_jobs.shipped_revenue_by_city, order_jobs.order_quarantine):
        plan = _plan(job(spark, tables_dir))
        assert "ArrowEval" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_current_lines_shuffle_the_raw_rows_once(spark, tables_dir):
    plan = _plan(order_jobs.shipped_revenue_by_city(spark, tables_dir))
    assert plan.count("Exchange hashpartitioning(order_ref") == 1


def test_nfc_matches_python_on_combining_text(spark):
    import random
    import unicodedata

    from stagecraft.functions.text import nfc

    # Made-up strings mixing ASCII, Latin letters, combining marks, Hangul
    # jamo and syllables, and Latin extended letters.
    rng = random.Random(5)
    ranges = [(0x20, 0x7E), (0xC0, 0x17F), (0x300, 0x36F), (0x1100, 0x11FF), (0xAC00, 0xD7A3), (0x1E00, 0x1EFF)]
    values = ["e\u0301cole", "A\u030angstro\u0308m", "\ufb01", "", None]
    for _ in range(2000):
        values.append("".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(rng.randint(0, 8))))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["n"] for r in df.select("i", nfc(df["s"]).alias("n")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else unicodedata.normalize("NFC", v)), repr(v)


def test_city_fold_sends_only_distinct_spellings_to_python(spark, tables_dir):
    plan = _plan(order_jobs.city_spellings(spark, tables_dir))
    assert "ArrowEvalPython" in plan
    python_part = plan.split("ArrowEvalPython", 1)[1]
    assert "HashAggregate(keys=[city" in python_part


def test_refresh_leaves_nothing_cached(spark, tables_dir):
    from stagecraft.plans.refresh import refresh
    from stagecraft.plans.stages import stage

    df = spark.read.parquet(f"{tables_dir}/landed_orders.parquet")
    refresh({"data_id": "x", "stages": [stage("row_count", columns=["city"])]}, lambda data_id: df)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()
