"""Promoting a catalogue of made-up datasets and reading them by id."""

from __future__ import annotations

import os

import pytest

from stagecraft.plans.refresh import outcome_frame, refresh
from stagecraft.plans.stages import stage
from stagecraft.sources import readers
from stagecraft.sources.promotion import promote_catalogue


def land(root, data_id, name, text):
    folder = os.path.join(root, *data_id.strip("/").replace("..", "%2E%2E").split("/"))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)


@pytest.fixture()
def zones(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "/t1/landing/a", "1.csv", "order id,a.b,size\n1,x,\n2,y,3\n")
    land(landing, "/t1/landing/a", "2.csv", "order id,a.b,size\n2,y,3\n")
    land(landing, "/t2/landing/a", "1.csv", "id\n1\n")
    land(landing, "/t1/landing/b", "1.json", '{"n": 1}\n{"n"\n{"n": 2}\n')
    land(landing, "/t1/landing/../c", "1.csv", "id\n1\n")
    land(landing, "/t1/landing/e", "1.txt", "id\n1\n")
    spark.range(7).write.parquet(f"{landing}/t1/landing/p")
    datasets = [
        (1, "/t1/landing/a", "csv"), (2, "/t2/landing/a", "csv"), (3, "/t1/landing/b", "json"), (4, "/t1/landing/../c", "csv"),
        (5, "/t1/Landing/d", "csv"), (6, "/t1/landing/e", "csv"), (7, "/t1/landing/x", "xlsx"), (8, "t1/landing/p/", "parquet"),
        (9, "/t1/landing/y", None), (10, "/t1/landing/none", "parquet"),
    ]
    return landing, f"{scratch}/zones", spark.createDataFrame(datasets, "dataset_id long, data_id string, fmt string")


def test_catalogue(spark, zones):
    landing, trusted, datasets = zones
    schema = spark.createDataFrame([], "n long").schema
    got = {r["dataset_id"]: (r["outcome"], r["n_rows"]) for r in promote_catalogue(datasets, landing, trusted, schema).collect()}
    assert got == {
        1: ("promoted", 3), 2: ("target_taken", None), 3: ("promoted", 2), 4: ("invalid_path", None), 5: ("no_landing_segment", None),
        6: ("no_data", None), 7: ("unsupported_format", None), 8: ("promoted", 7), 9: ("unsupported_format", None), 10: ("no_data", None),
    }
    assert sorted(os.listdir(f"{trusted}/trusted")) == ["a", "b", "p"]
    by_landing_id = readers.scan_dataset(spark, trusted, "/t1/landing/a", zone="trusted")
    assert by_landing_id.columns == ["order id", "a.b", "size"]
    assert sorted(map(tuple, readers.scan_dataset(spark, trusted, "/t1/trusted/a", zone="trusted").collect()), key=str) == [
        ("1", "x", None), ("2", "y", "3"), ("2", "y", "3"),
    ]


def test_missing_data_is_told_from_a_failed_read(spark, zones):
    landing, trusted, _ = zones
    with pytest.raises(readers.DatasetNotFound):
        readers.scan_dataset(spark, trusted, "/t1/landing/a", zone="trusted")
    assert readers.find_dataset(spark, landing, "/t1/landing/none") is None
    with pytest.raises(ValueError):
        readers.scan_dataset(spark, landing, "/t1/landing/a", zone="raw")
    land(trusted, "/trusted/broken", "part-0.parquet", "not a Parquet file")

    def read(data_id):
        return readers.find_dataset(spark, trusted, data_id, zone="trusted")

    stages = [stage("row_count", status="state", columns=["a"]), stage("dropna", columns=["None"])]
    rows = outcome_frame(spark, [refresh({"data_id": "/t1/trusted/none", "stages": stages}, read)]).collect()
    assert [r["message"] for r in rows] == [None, "no data found with the current identifier"]
    assert {r["status"] for r in rows} == {"state"}
    with pytest.raises(Exception, match="footer|FOOTER|broken"):
        refresh({"data_id": "/t1/trusted/broken", "stages": stages}, read)
