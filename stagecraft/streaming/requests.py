"""Streaming jobs over the stage-request log.

Log rows can arrive out of ``received_at`` order, and some are written
twice. Every job first drops repeated request ids: the sessions compare them with
those the stream has stored (see :mod:`stagecraft.streaming.arrivals`), the others
use Spark's stateful deduplication. By default the state remembers every request id ever seen, so
a repeat is dropped however late it comes (use the RocksDB state store
provider so that state lives on executor disk, spread over the shuffle
partitions). A caller who knows how late a repeat can be logged passes
``delay``: the state is then keyed by ``(request_id, received_at)`` under a
watermark on ``received_at`` (repeats share both) and released once it falls
behind the watermark, at the price of dropping rows later than ``delay``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..functions.timestamps import as_utc_instant
from ..operators.sessions import gap_sessions
from ..plans import requests as rules
from ..sources import trusted
from . import arrivals, sinks

DEFAULT_DELAY: str | None = None


def deduplicated(stream: DataFrame, delay: str | None = DEFAULT_DELAY) -> DataFrame:
    """The first row of every request_id, across batches and restarts.

    With ``delay=None`` no row is ever dropped for being late; with a delay
    such as ``"7 hours"`` the state stays bounded and rows logged more than
    ``delay`` behind the newest ``received_at`` are dropped."""
    if delay is None:
        return stream.dropDuplicates(["request_id"])
    keyed = stream.withColumn("_event", as_utc_instant(F.col("received_at")))
    return keyed.withWatermark("_event", delay).dropDuplicates(["request_id", "_event"]).drop("_event")


def _start(writer, trigger_once: bool):
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def dedupe_to(stream: DataFrame, path: str, checkpoint: str, delay: str | None = DEFAULT_DELAY, trigger_once: bool = True):
    """Append each request once to ``path``."""
    deduped = deduplicated(stream, delay).select("request_id", "received_at", "tenant", "data_id", "body")
    writer = deduped.writeStream.foreachBatch(lambda df, i: sinks.write_batch(df, path, i)).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, trigger_once)


def type_counts_per_request(requests: DataFrame) -> DataFrame:
    """``(type, n, u)``: for each request and each stage type it uses, the
    number of its stages of that type and how many are pending. Computed
    inside each request row with array functions."""
    parsed = rules.parsed(requests).where(F.col("stages").isNotNull())

    def type_of(s):
        return doc.get(s, "$.attribute.type", "string")

    def pending(s):
        return F.coalesce(doc.get(s, "$.attribute.status", "string") == "update", F.lit(False))

    kinds = F.array_distinct(F.transform("stages", type_of))
    per_type = F.transform(
        kinds,
        lambda t: F.struct(
            t.alias("type"),
            F.size(F.filter("stages", lambda s: type_of(s).eqNullSafe(t))).alias("n"),
            F.size(F.filter("stages", lambda s: type_of(s).eqNullSafe(t) & pending(s))).alias("u"),
        ),
    )
    return parsed.select(F.inline(per_type))


def stage_type_counts(stream: DataFrame, path: str, checkpoint: str, delay: str | None = DEFAULT_DELAY, trigger_once: bool = True):
    """Running stage, pending-stage and request counts per stage type.

    Each deduplicated request contributes one row per stage type it uses,
    so the requests per type are a plain count and the streaming state holds
    one row per type. The complete result is written every batch; the
    latest batch holds the current counts.
    """
    counts = (
        type_counts_per_request(deduplicated(stream, delay))
        .groupBy("type")
        .agg(
            F.sum("n").cast("bigint").alias("n_stages"),
            F.sum("u").cast("bigint").alias("n_update"),
            F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        )
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, i: sinks.write_batch(df, path, i))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger_once)


def quarantine(stream: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str, delay: str | None = DEFAULT_DELAY, trigger_once: bool = True):
    """Validate each request as it arrives: valid ones are forwarded to
    ``valid_path``, invalid ones go to ``quarantine_path`` with the first
    rule they break."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(rules.validation(batch), "request_id").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.write_batch(checked.where(F.col("is_valid")).drop("is_valid", "reason", "n_stages"), valid_path, batch_id)
            sinks.write_batch(
                checked.where(~F.col("is_valid")).select("request_id", "reason", "received_at", "tenant"),
                quarantine_path,
                batch_id,
            )
        finally:
            checked.unpersist()

    deduped = deduplicated(stream, delay).select("request_id", "received_at", "tenant", "data_id", "body")
    writer = deduped.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


SESSION_KEY = ["tenant", "session_start"]


def _gap(gap_seconds: int):
    return F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")


def _as_sessions(requests: DataFrame) -> DataFrame:
    return requests.select(
        "tenant",
        F.col("received_at").alias("session_start"),
        F.col("received_at").alias("session_end"),
        F.lit(1).cast("bigint").alias("n_requests"),
    )


def _near(existing: DataFrame, new: DataFrame, gap_seconds: int) -> DataFrame:
    """Existing sessions within one gap of the span of their tenant's new
    requests: the only ones a merge can change."""
    span = new.groupBy("tenant").agg(F.min("session_start").alias("_lo"), F.max("session_end").alias("_hi"))
    near = (F.col("session_end") >= F.col("_lo") - _gap(gap_seconds)) & (
        F.col("session_start") <= F.col("_hi") + _gap(gap_seconds)
    )
    return existing.join(span, "tenant").where(near).drop("_lo", "_hi")


def _micros(c: Column) -> Column:
    return F.unix_micros(as_utc_instant(c))


def _keyed(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    # Intervals in (start, end) order per tenant; see
    # stagecraft.operators.sessions for why no tenant lands in one task.
    return gap_sessions(
        pieces,
        ["tenant"],
        _micros(F.col("session_start")),
        "session_end",
        gap_seconds,
        end_micros=_micros(F.col("session_end")),
    )


def _folded(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("tenant", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_requests").cast("bigint").alias("n_requests"),
    ).drop("_session")


def fold_sessions(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Fold intervals (``tenant, session_start, session_end, n_requests``)
    into sessions: per tenant, in start order, an interval joins the running
    session unless it starts more than ``gap_seconds`` after the latest end
    so far. A late request can thus bridge two sessions."""
    return _folded(_keyed(pieces, gap_seconds))


def session_changes(existing: DataFrame | None, requests: DataFrame, gap_seconds: int) -> DataFrame:
    """What adding ``requests`` changes in the sessions table: the folded
    sessions (``_removed`` false) and a removal row for every nearby session
    that a fold absorbed into one with an earlier start (``_removed`` true).
    Its size follows the batch, not the table.

    Both parts come from one numbering of the pieces: the removal rows are
    stored pieces that start after the first start of their session.
    """
    new = _as_sessions(requests).withColumn("_stored", F.lit(False))
    if existing is None:
        return fold_sessions(new.drop("_stored"), gap_seconds).withColumn("_removed", F.lit(False))
    near = _near(existing, new, gap_seconds).withColumn("_stored", F.lit(True))
    keyed = _keyed(near.unionByName(new), gap_seconds)
    absorbed = keyed.where(F.col("_stored") & (_micros(F.col("session_start")) > F.col("_session.t"))).select(
        "tenant", "session_start", "session_end", "n_requests", F.lit(True).alias("_removed")
    )
    folded = _folded(keyed.drop("_stored")).withColumn("_removed", F.lit(False))
    return folded.unionByName(absorbed)


def _resolve_sessions(stored: DataFrame) -> DataFrame:
    # Newest version per session key; a removal row hides the session. The
    # maximum over a struct is combined map-side, so a busy tenant's rows are
    # reduced before the shuffle.
    newest = stored.groupBy(*SESSION_KEY).agg(
        F.max(F.struct("_version", "_removed", "session_end", "n_requests")).alias("_s")
    )
    return newest.where(~F.col("_s._removed")).select(
        *SESSION_KEY, F.col("_s.session_end").alias("session_end"), F.col("_s.n_requests").alias("n_requests")
    )


def read_sessions(spark, path: str, lo: Column | None = None, hi: Column | None = None) -> DataFrame | None:
    """The current sessions table at ``path`` (``None`` before the first
    commit). With ``lo``/``hi`` (constant columns), only sessions that end
    at or after ``lo`` and start at or before ``hi``.

    The bounds are applied to stored rows before the newest version of each
    key is chosen, so they reach the Parquet scan. That is safe because a
    session's start is its key and its end only grows from one version to
    the next (removal rows carry the end the session had), so when any
    stored row of a key passes the bounds, its newest row does too.
    """
    parts = trusted.table_parts(spark, path)
    if not parts:
        return None
    stored = spark.read.parquet(*parts)
    if lo is not None:
        stored = stored.where(F.col("session_end") >= lo)
    if hi is not None:
        stored = stored.where(F.col("session_start") <= hi)
    return _resolve_sessions(stored)


def compact_sessions(spark, path: str) -> int | None:
    """Fold the session deltas into one compacted copy at the latest
    version; returns that version."""
    versions = trusted.committed_versions(spark, path)
    if not versions:
        return None
    latest = versions[-1]
    current = read_sessions(spark, path)
    current.withColumn("_version", F.lit(latest)).withColumn("_removed", F.lit(False)).write.mode(
        "overwrite"
    ).parquet(trusted.compacted_path(path, latest))
    return latest


def sessions(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    delay: str | None = DEFAULT_DELAY,
    trigger_once: bool = True,
    compact_after: int | None = 32,
):
    """Per-tenant request sessions with an inactivity gap of
    ``gap_seconds`` (a request exactly that long after the previous one
    continues the session), kept as a versioned table at ``path``; read it
    with :func:`read_sessions`.

    Each batch commits the next delta, holding only the sessions its requests
    touch and removal rows for sessions they merged away (see
    :mod:`stagecraft.sources.trusted` for the folder layout), so a batch
    writes in proportion to itself, a replayed batch changes nothing, and the
    table is complete after every batch. Only stored sessions within one gap
    of the batch's time span are read back, and the time bounds reach the
    Parquet scan. Every ``compact_after`` batches the deltas are folded into
    a compacted copy.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version, delta_path = trusted.next_version(spark, path, sinks.batch_name(batch, batch_id))
        if delta_path is None:
            return
        if delay is None:
            requests = arrivals.new_rows(batch, batch_id, checkpoint, key=["request_id"])
        else:
            requests = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The batch's time span widened by one gap, as text in the
            # session time zone and cast back, so the bounds are constants
            # of the column's own type.
            span = requests.agg(
                (F.min("received_at") - _gap(gap_seconds)).cast("string").alias("lo"),
                (F.max("received_at") + _gap(gap_seconds)).cast("string").alias("hi"),
            ).first()
            if span["lo"] is None:
                return
            kind = requests.schema["received_at"].dataType
            lo, hi = F.lit(span["lo"]).cast(kind), F.lit(span["hi"]).cast(kind)
            existing = read_sessions(spark, path, lo, hi)
            changes = session_changes(existing, requests, gap_seconds).withColumn("_version", F.lit(version))
            changes.write.mode("overwrite").parquet(delta_path)
        finally:
            requests.unpersist()
        if compact_after is not None and trusted.pending_deltas(spark, path) >= compact_after:
            compact_sessions(spark, path)

    rows = stream if delay is None else deduplicated(stream, delay)
    writer = rows.select("request_id", "tenant", "received_at").writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)
