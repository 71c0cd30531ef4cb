"""The refresh entry point on a request document."""

from __future__ import annotations

import pytest

from stagecraft.plans.refresh import refresh, response_frame
from stagecraft.plans.stages import apply_stages, stage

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


def _request():
    return {
        "data_id": "/tenant/landing/sales",
        "stages": [{"attribute": {"type": "row_filter", "status": "update", "meta": {},
                                  "params": {"columns": ["city"], "filters": ["="], "values": ["Oslo"]}}}],
    }


def test_refresh_profiles_pending_stage(sales):
    req = _request()
    out = refresh(req, lambda data_id: sales)
    attr = out["stages"][0]["attribute"]
    assert attr["status"] == "state"
    data = attr["data"]
    rows = sorted(zip(data["id"], data["city"], data["tags"], data["qty"], data["price"]))
    assert rows == [("1", "Oslo", "a-b-c", "9", "2"), ("2", "Oslo", "a", "10", "0")]
    assert attr["meta"]["schema"] == {c: "string" for c in ["id", "city", "tags", "qty", "price"]}
    assert attr["meta"]["shape"] == {"rows": 2, "columns": 5}
    assert req["stages"][0]["attribute"]["status"] == "update"


def test_settled_stages_are_skipped_unless_replayed(sales):
    settled = refresh(_request(), lambda data_id: sales)
    settled["stages"].append(stage("empty_handover"))
    plain = refresh(settled, lambda data_id: sales)
    assert plain["stages"][1]["attribute"]["meta"]["shape"]["rows"] == 6
    replayed = refresh(settled, lambda data_id: sales, replay=True)
    assert replayed["stages"][1]["attribute"]["meta"]["shape"]["rows"] == 2


def test_missing_dataset_settles_with_report(sales):
    out = refresh(_request(), lambda data_id: None)
    attr = out["stages"][0]["attribute"]
    assert attr["status"] == "state"
    assert attr["meta"]["report"] == ["no data found with the current identifier"]


def test_failed_stage_names_its_position(sales, spark):
    req = {"data_id": "x", "stages": [stage("sort_data", columns=[], filters=["ascending"])]}
    out = refresh(req, lambda data_id: sales)
    assert "stage 0" in out["stages"][0]["attribute"]["meta"]["report"][0]
    assert response_frame(spark, out).count() == 1


def test_preview_is_bounded(spark):
    df = spark.range(1001).selectExpr("id")
    out = refresh({"data_id": "x", "stages": [stage("empty_handover")]}, lambda data_id: df)
    attr = out["stages"][0]["attribute"]
    assert attr["meta"]["shape"]["rows"] == 1001
    assert len(attr["data"]["id"]) == 1000


def test_all_stage_types_from_documents(sales):
    doc = [
        stage("select_columns", columns=["id", "city", "tags", "qty", "price"]),
        stage("rename_column", columns=["price"], values=["cost"]),
        stage("fill_missing_values", columns=["city"], values=["none"]),
        stage("split_column", columns=["tags"], filters=["-"]),
        stage("calculate_column", columns=["v"], filters=["mult"], values=["qty", "cost"],
              limitations={"columns": ["city"], "filters": ["=="], "values": ["Oslo"], "fallback": ["0"]}),
        stage("drop_duplicates", columns=["None"]),
        stage("dropna", columns=["qty"]),
        stage("drop_columns", columns=["tags_2"]),
        stage("sort_data", columns=["id"], filters=["ascending"]),
        stage("row_filter", columns=["qty"], filters=["!="], values=["10"]),
        stage("group_data", columns=["city"], values={"v": ["sum"]}),
        stage("row_count", columns=["city"]),
        stage("empty_handover"),
    ]
    out = apply_stages(sales, doc)
    assert out.columns == ["city", "count"]
    assert out.count() == 3
