"""Writing prepared tables to the trusted zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .paths import zone_paths


class PromotionRefused(ValueError):
    """The dataset id has no trusted location to write to."""


def promote_to_trusted(df: DataFrame, root: str, data_id: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to the trusted path of ``data_id`` and return
    that path.

    An id without a ``landing`` segment (or an invalid one) is refused, so
    a write can never land on its own source. An existing target is an
    error and stays untouched unless ``mode="overwrite"`` is chosen.
    """
    _, trusted = zone_paths(root, data_id)
    if trusted is None:
        raise PromotionRefused(f"{data_id!r} has no landing segment to promote from")
    df.write.mode(mode).parquet(trusted)
    return trusted
