"""Structured Streaming jobs over the change feed and the bag scan log.

History and live state are kept current with `foreachBatch`: each
micro-batch is folded into the stored table by an idempotent merge that
rewrites only the partitions the batch touches, so replaying a batch after a
failure or restart stores the same rows (the sink is effectively exactly
once).  Streaming windows with watermarks do not fit these feeds: late rows
of any age must still count, and stream-side `lag` is not supported.

Counts are ordinary stateful aggregations: a deduplication (state keyed by
the change or scan identity) feeds a count per group, emitted in complete
mode and published whole each micro-batch.  Exact distinct counts are not
supported by streaming aggregation, so each distinct measure is its own
dedup-then-count query; the final table joins them on the group key.
Progress and state live in checkpoint folders under the mart store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timecols import hour_slot
from tarmac.operators import history as H
from tarmac.sources.store import Store

LIVE_STREAM_BUCKETS = 64


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         mode: str = "append", available_now: bool = True, name: str | None = None):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _persisted(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run `handler` on a persisted micro-batch (it reads the batch several times)."""

    def run(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, epoch)
        finally:
            batch.unpersist()

    return run


# -- history ------------------------------------------------------------------------

def history_stream(changes: DataFrame, store: Store, table: str, checkpoint: str,
                   available_now: bool = True):
    """Fold every micro-batch of the change feed into the stored history table."""
    from tarmac.plans.history_jobs import merge_history

    def fold(batch: DataFrame, _epoch: int) -> None:
        if not batch.isEmpty():
            merge_history(store, batch, table)

    return _run(changes, _persisted(fold), checkpoint, available_now=available_now)


# -- live state ----------------------------------------------------------------------

def _bucket(n: int):
    return F.pmod(F.xxhash64("flight_id"), F.lit(n)).cast("int")


def upsert_live(store: Store, table: str, batch: DataFrame, buckets: int = LIVE_STREAM_BUCKETS) -> None:
    """Upsert the latest change per flight of `batch` into the stored live table.

    The table is partitioned by a fixed hash bucket of flight_id, so a
    flight always lives in one bucket and only touched buckets are rewritten.
    The stored `last_seq` breaks ties between equal change times across
    batches; a late row never replaces a newer one.
    """
    latest = F.max_by(F.struct(*H.SNAPSHOT_COLUMNS, "change_ts", "seq"), F.struct("change_ts", "seq"))
    new = batch.groupBy("flight_id").agg(latest.alias("_l")).select(
        "flight_id", *[F.col(f"_l.{c}").alias(c) for c in H.SNAPSHOT_COLUMNS],
        F.col("_l.change_ts").alias("last_update_ts"), F.col("_l.seq").alias("last_seq"),
    ).withColumn("bucket", _bucket(buckets))
    if not store.exists(table):
        store.write(new, table, partition_by=["bucket"])
        return
    stored = store.read(table)
    touched_buckets = new.select("bucket").distinct()
    in_buckets = stored.join(touched_buckets, "bucket", "left_semi")
    cols = new.columns
    both = in_buckets.select(*cols).unionByName(new)
    pick = F.max_by(F.struct(*[c for c in cols if c != "flight_id"]), F.struct("last_update_ts", "last_seq"))
    merged = both.groupBy("flight_id").agg(pick.alias("_m")).select(
        "flight_id", *[F.col(f"_m.{c}").alias(c) for c in cols if c != "flight_id"])
    store.replace_partitions(merged.select(*cols), table, ["bucket"])


def live_stream(changes: DataFrame, store: Store, table: str, checkpoint: str, available_now: bool = True,
                buckets: int = LIVE_STREAM_BUCKETS):
    def fold(batch: DataFrame, _epoch: int) -> None:
        if not batch.isEmpty():
            upsert_live(store, table, batch, buckets)

    return _run(changes, _persisted(fold), checkpoint, available_now=available_now)


def read_live(store: Store, table: str) -> DataFrame:
    return store.read(table).select(*H.LIVE_COLUMNS)


# -- distinct counts -----------------------------------------------------------------

def distinct_count_streams(stream: DataFrame, groups: list[str], measures: dict[str, tuple[list[str], str]],
                           store: Store, table: str, checkpoint_root: str, available_now: bool = True) -> list:
    """Start one dedup-then-count query per measure; each publishes `<table>_<measure>`.

    `measures` maps an output column to (dedup columns, counted column); rows
    are deduplicated on the dedup columns (state kept across micro-batches and
    restarts), then non-NULL values of the counted column are counted per
    group.  Late rows update their own group whenever they arrive.
    """
    queries = []
    for measure, (dedup_cols, counted) in measures.items():
        agg = (stream.dropDuplicates(dedup_cols).groupBy(*groups)
               .agg(F.count(counted).alias(measure)))
        name = f"{table}_{measure}"

        def publish(batch: DataFrame, _epoch: int, name: str = name) -> None:
            store.write(batch, name)

        queries.append(_run(agg, publish, f"{checkpoint_root}/{measure}", mode="complete",
                            available_now=available_now))
    return queries


def read_distinct_counts(store: Store, table: str, groups: list[str], measures: list[str]) -> DataFrame:
    """Join the per-measure count tables on the group key (NULL keys match NULL keys)."""
    frames = [store.read(f"{table}_{m}") for m in measures]
    out = frames[0]
    for other in frames[1:]:
        cond = [out[g].eqNullSafe(other[g]) for g in groups]
        out = out.join(other, cond, "full").select(
            *[F.coalesce(out[g], other[g]).alias(g) for g in groups],
            *[c for c in out.columns if c not in groups], *[other[c] for c in other.columns if c not in groups])
    return out.select(*groups, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])


def hourly_change_stream(changes: DataFrame, store: Store, table: str, checkpoint_root: str,
                         available_now: bool = True) -> list:
    s = changes.select(hour_slot("change_ts").alias("hour_start"), "airline_code", "seq", "flight_id")
    return distinct_count_streams(
        s, ["hour_start", "airline_code"],
        {"changes": (["seq"], "seq"), "flights": (["hour_start", "airline_code", "flight_id"], "flight_id")},
        store, table, checkpoint_root, available_now)


def bag_scan_count_stream(scans: DataFrame, store: Store, table: str, checkpoint_root: str,
                          available_now: bool = True) -> list:
    cols = scans.columns
    s = scans.withColumn("hour_start", hour_slot("scan_time")).withColumn("_row", F.lit(1))
    return distinct_count_streams(
        s, ["hour_start", "scan_type"],
        {"scans": (cols, "_row"), "bags": (["hour_start", "scan_type", "bag_tag"], "bag_tag")},
        store, table, checkpoint_root, available_now)


def await_all(queries: list) -> None:
    for q in queries:
        q.awaitTermination()

