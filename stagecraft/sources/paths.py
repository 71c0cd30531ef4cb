"""Mapping logical dataset ids to storage paths.

A dataset id such as ``/t0007/landing/orders_00`` names a tenant, a zone and
a dataset. Two layouts are supported:

* **mounted zones** (:func:`zone_paths`): the tenant segment is dropped and
  the rest is placed under a storage root, ``<root>/landing/orders_00/``;
  the trusted copy lives at the same place with ``landing`` replaced by
  ``trusted``. Ids that climb out with ``.`` or ``..`` are rejected.
* **tenant folders** (:func:`tenant_location`): the whole id is kept, so
  ``<root>/t0007/landing/orders_00/``; empty segments are dropped and ``.``
  or ``..`` segments are stored percent-encoded, so every id has its own
  folder and none can climb out of the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Segments removed wherever they occur: storage prefixes that older clients
# put into ids.
STORAGE_SEGMENTS = ("mnt", "dbfs:")

_DOT_SEGMENTS = {".": "%2E", "..": "%2E%2E"}


def _segments(data_id: str) -> list[str]:
    return [s for s in data_id.split("/") if s and s not in STORAGE_SEGMENTS]


def zone_paths(root: str, data_id: str) -> tuple[str | None, str | None]:
    """``(landing_path, trusted_path)`` of one id in the mounted-zone layout;
    both ``None`` for an invalid id, the second ``None`` when the id has no
    ``landing`` segment."""
    rest = _segments(data_id)[1:]
    if not rest or any(s in (".", "..") for s in rest):
        return None, None
    landing = root.rstrip("/") + "/" + "/".join(rest) + "/"
    if "landing" not in rest:
        return landing, None
    i = rest.index("landing")
    trusted_rest = rest[:i] + ["trusted"] + rest[i + 1 :]
    return landing, root.rstrip("/") + "/" + "/".join(trusted_rest) + "/"


def trusted_location(root: str, data_id: str) -> str | None:
    """Where the mounted-zone layout keeps promoted data: the trusted path of a
    landing id, or the own path of an id that names the trusted zone."""
    own, trusted = zone_paths(root, data_id)
    return trusted or (own if "trusted" in _segments(data_id)[1:] else None)


def zone_path_columns(data_id: Column, root: str) -> tuple[Column, Column, Column]:
    """``(valid, landing_path, trusted_path)`` as Spark expressions, the
    same rules as :func:`zone_paths` applied to a column of ids."""
    parts = F.filter(F.split(data_id, "/", -1), lambda s: (s != "") & ~s.isin(*STORAGE_SEGMENTS))
    rest = F.slice(parts, 2, 1 << 30)
    bad = F.exists(rest, lambda s: s.isin(".", ".."))
    valid = data_id.isNotNull() & (F.size(rest) > 0) & ~bad
    base = F.lit(root.rstrip("/") + "/")
    landing = F.when(valid, F.concat(base, F.array_join(rest, "/"), F.lit("/")))
    pos = F.array_position(rest, "landing")
    trusted_rest = F.concat(
        F.slice(rest, 1, F.greatest(pos - 1, F.lit(0))), F.array(F.lit("trusted")), F.slice(rest, pos + 1, 1 << 30)
    )
    trusted = F.when(valid & (pos > 0), F.concat(base, F.array_join(trusted_rest, "/"), F.lit("/")))
    return valid, landing, trusted


def resolve_paths(datasets: DataFrame, root: str) -> DataFrame:
    """``(dataset_id, data_id, valid, landing_path, trusted_path)`` for every
    catalogued dataset."""
    valid, landing, trusted = zone_path_columns(F.col("data_id"), root)
    return datasets.select(
        "dataset_id",
        "data_id",
        valid.alias("valid"),
        landing.alias("landing_path"),
        trusted.alias("trusted_path"),
    )


def tenant_location(root: str, path: str) -> str:
    """Where the tenant-folder layout stores a dataset or file id."""
    segs = [_DOT_SEGMENTS.get(s, s) for s in path.split("/") if s]
    return root.rstrip("/") + "/" + "/".join(segs)
