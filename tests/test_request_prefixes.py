"""Shared opening stages against plain Python, on the request log and made-up rows."""

from __future__ import annotations

import json
from collections import defaultdict

from stagecraft.plans.requests import checked_requests, shared_prefixes


def expected(rows):
    prefixes = defaultdict(dict)
    for request_id, body in rows:
        request = json.loads(body)
        if not isinstance(request.get("data_id"), str):
            continue
        steps, last = [], None
        for stage in request["stages"]:
            attribute = stage["attribute"]
            if attribute.get("status") != "update":
                continue
            last = attribute["type"]
            steps.append(json.dumps([last, attribute.get("params", "absent")], sort_keys=True))
            prefixes[request["data_id"], tuple(steps)][request_id] = last
    return {(min(ids), len(k[1]), k[0], min(ids.values()), len(ids)) for k, ids in prefixes.items() if len(ids) > 1}


def test_request_log(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        log = spark.read.parquet(f"{folder}/stage_requests.parquet")
        valid = checked_requests(log).where("is_valid").select("request_id", "body").collect()
        got = shared_prefixes(log).collect()
        assert got and {tuple(r) for r in got} == expected(valid) and len(got) == len(expected(valid))


def test_key_order_and_list_order(spark):
    def body(status, *steps):
        stages = ", ".join(f'{{"attribute": {{"type": "{t}", "status": "{status}", "params": {p}}}}}' for t, p in steps)
        return f'{{"data_id": "/t/landing/a", "stages": [{stages}]}}'

    one, swapped = '{"columns": ["a", "b"], "values": {"x": 1, "y": null}}', '{ "values": {"y":null,"x":1},"columns":["a","b"]}'
    rows = [
        (1, body("update", ("dropna", one), ("group_data", one))),
        (2, body("update", ("dropna", swapped), ("group_data", swapped), ("dropna", "{}"))),
        (3, body("update", ("dropna", one.replace('"a", "b"', '"b", "a"')))),
        (4, body("update", ("dropna", one.replace("null", '"null"')))),
        (5, body("state", ("dropna", one), ("group_data", one))),
        (6, body("update", ("Dropna", one))),
    ]
    got = {tuple(r) for r in shared_prefixes(spark.createDataFrame(rows, "request_id long, body string")).collect()}
    assert got == {(1, 1, "/t/landing/a", "dropna", 2), (1, 2, "/t/landing/a", "group_data", 2)} == expected(rows[:5])
