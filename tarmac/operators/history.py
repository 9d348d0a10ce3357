"""Type-2 version history of flights, built set-wise from a change feed.

The change feed carries one full record per insert or update of a flight
(`change_ts`, arrival order `seq`, `changed_by`).  A flight's versions are its
distinct changes ordered by `(change_ts, seq)`; each version is valid from its
own `change_ts` until the next version's, and the last one stays open.

Skew.  A single flight can carry a large share of the feed (a faulty sender
that resends one flight continuously).  A window partitioned by flight alone
would put that whole flight into one task.  Versions of such busy flights are
therefore numbered inside (flight, time chunk) window partitions, and a small
per-chunk summary (one row per busy flight and chunk) supplies the previous
version and next start across chunk borders.  Ordering by (chunk, change_ts,
seq) equals ordering by (change_ts, seq) because the chunk is a monotone
function of change_ts.  All other flights are one chunk each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timecols import epoch_hours, minutes_between
from tarmac.sources.schemas import SNAPSHOT_COLUMNS

# Columns whose change is classified, in priority order, with their labels.
TRACKED = [("etd", "ETD_CHANGE"), ("status_code", "STATUS_CHANGE"), ("gate", "GATE_CHANGE")]
TRACKED_COLUMNS = [c for c, _ in TRACKED]

HISTORY_COLUMNS = (
    ["flight_id", "seq"] + SNAPSHOT_COLUMNS + ["valid_from", "valid_to", "change_reason", "changed_by"]
)
LIVE_COLUMNS = ["flight_id"] + SNAPSHOT_COLUMNS + ["last_update_ts"]

DEFAULT_CHUNK_HOURS = 24
# Rows from which a flight is dealt to several tasks by time chunk.
BUSY_ROWS = 100_000


def _chunk(ts: Column, chunk_hours: int) -> Column:
    return F.floor(epoch_hours(ts) / F.lit(chunk_hours)).cast("long")


def _with_neighbours(changes: DataFrame, chunk_hours: int, busy_rows: int, stored: str | None = None) -> DataFrame:
    """Distinct changes with `_prev` and `_next`, structs of their neighbours in (change_ts, seq) order.

    `_prev` holds the previous version's tracked columns, `_next` the next one's change_ts.  `stored` names a boolean
    column that both hold too; of copies that differ in it, the one where it is true stays.

    The rows are shuffled once, on (flight_id, chunk), for replay removal, the window and the join that stitches the
    chunks of busy flights together.  There are at most as many busy flights as `busy_rows` fits into the feed, so they
    are broadcast, and only their rows are summarised by chunk.  Replays do not change a minimum or maximum.
    """
    marks = [stored] if stored else []
    known = changes.filter(F.col("flight_id").isNotNull())
    busy = known.groupBy("flight_id").agg(F.count("*").alias("_rows")).filter(F.col("_rows") > busy_rows).select(
        "flight_id", F.lit(True).alias("_busy"))
    keyed = known.join(F.broadcast(busy), "flight_id", "left").withColumn(
        "_chunk", F.when(F.col("_busy"), F.coalesce(_chunk(F.col("change_ts"), chunk_hours), F.lit(-1).cast("long"))))
    c = keyed.drop("_busy").repartition("flight_id", "_chunk")
    if stored:
        copies = Window.partitionBy("flight_id", "_chunk", "seq").orderBy(F.desc(stored))
        c = c.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    else:
        c = c.dropDuplicates(["flight_id", "_chunk", "seq"])
    w = Window.partitionBy("flight_id", "_chunk").orderBy("change_ts", "seq")
    c = (c.withColumn("_prev_in", F.lag(F.struct(*TRACKED_COLUMNS, *marks)).over(w))
         .withColumn("_next_in", F.lead(F.struct("change_ts", *marks)).over(w)))

    summary = keyed.filter("_busy").groupBy("flight_id", "_chunk").agg(
        F.min(F.struct("change_ts", "seq", *[(~F.col(m)).alias("_added") for m in marks])).alias("_first"),
        F.max(F.struct("change_ts", "seq", *marks, *TRACKED_COLUMNS)).alias("_last"),
    )
    ws = Window.partitionBy("flight_id").orderBy("_chunk")
    last = F.struct(*[F.col(f"_last.{c}").alias(c) for c in [*TRACKED_COLUMNS, *marks]])
    first = F.struct(F.col("_first.change_ts").alias("change_ts"), *[(~F.col("_first._added")).alias(m) for m in marks])
    summary = summary.select("flight_id", "_chunk", F.lag(last).over(ws).alias("_prev_chunk"),
                             F.lead(first).over(ws).alias("_next_chunk"))
    return (
        c.join(summary, ["flight_id", "_chunk"], "left")
        .withColumn("_prev", F.coalesce("_prev_in", "_prev_chunk"))
        .withColumn("_next", F.coalesce("_next_in", "_next_chunk"))
        .drop("_prev_in", "_prev_chunk", "_next_in", "_next_chunk", "_chunk")
    )


def flight_versions(changes: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Distinct changes with their neighbours in (change_ts, seq) order.

    Adds `_prev` (struct of the previous version's tracked columns, NULL for a
    flight's first version) and `valid_to` (next version's change_ts, NULL for
    the open version).
    """
    return _with_neighbours(changes, chunk_hours, busy_rows).withColumn("valid_to", F.col("_next.change_ts")).drop("_next")


def change_reason(prev: str = "_prev") -> Column:
    """Label of a version against the previous one; first match wins."""
    label = F.when(F.col(prev).isNull(), F.lit("INSERT"))
    for column, name in TRACKED:
        label = label.when(~F.col(column).eqNullSafe(F.col(f"{prev}.{column}")), F.lit(name))
    return label.otherwise(F.lit("OTHER_UPDATE"))


def flight_history(changes: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Full type-2 history: one row per distinct (flight_id, seq)."""
    v = flight_versions(changes, chunk_hours, busy_rows)
    return v.select(
        "flight_id", "seq", *SNAPSHOT_COLUMNS,
        F.col("change_ts").alias("valid_from"),
        "valid_to",
        change_reason().alias("change_reason"),
        "changed_by",
    )


def merged_history(history: DataFrame, changes: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS,
                   busy_rows: int = BUSY_ROWS) -> DataFrame:
    """`history` with `changes` folded in; changes it already holds add nothing.

    A stored version gets a new label only if a new change now precedes it, and a new end only if one follows it.  So
    `history` may lack versions, as long as it has the stored neighbours of every new change.
    """
    columns = ["flight_id", *SNAPSHOT_COLUMNS, "change_ts", "seq", "changed_by"]
    rows = history.withColumnRenamed("valid_from", "change_ts").select(
        *columns, "valid_to", "change_reason", F.lit(True).alias("_stored"))
    rows = rows.unionByName(changes.select(*columns, F.lit(False).alias("_stored")), allowMissingColumns=True)
    v = _with_neighbours(rows, chunk_hours, busy_rows, "_stored")
    same_label = F.col("_stored") & F.coalesce("_prev._stored", F.lit(True))
    same_end = F.col("_stored") & F.coalesce("_next._stored", F.lit(True))
    return v.select(
        "flight_id", "seq", *SNAPSHOT_COLUMNS,
        F.col("change_ts").alias("valid_from"),
        F.when(same_end, F.col("valid_to")).otherwise(F.col("_next.change_ts")).alias("valid_to"),
        F.when(same_label, F.col("change_reason")).otherwise(change_reason()).alias("change_reason"),
        "changed_by",
    )


def change_labels(changes: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """Why each distinct change was recorded."""
    v = flight_versions(changes, chunk_hours)
    return v.select("flight_id", "seq", "change_ts", change_reason().alias("change_reason"))


def live_state(changes: DataFrame) -> DataFrame:
    """Latest version of each flight; a late row never replaces a newer change.

    A single aggregation whose partial (map-side) phase keeps one row per
    flight and task, so a flight with a huge share of the feed stays cheap.
    """
    latest = F.max_by(F.struct(*SNAPSHOT_COLUMNS, "change_ts"), F.struct("change_ts", "seq"))
    return changes.groupBy("flight_id").agg(latest.alias("_l")).select(
        "flight_id", *[F.col(f"_l.{c}").alias(c) for c in SNAPSHOT_COLUMNS],
        F.col("_l.change_ts").alias("last_update_ts"),
    )


def live_from_schedule(flights: DataFrame) -> DataFrame:
    """Current-state seed of every scheduled flight (exact repeats once)."""
    f = flights.dropDuplicates(["flight_id"])
    return f.select(
        "flight_id", "flight_number",
        F.coalesce(F.to_date("std"), F.to_date("sta")).alias("op_date"),
        "airline_code", "origin", "destination", "std", "sta",
        F.col("std").alias("etd"), F.col("sta").alias("eta"), "atd", "ata",
        F.when(F.col("atd").isNull(), F.lit("SCHED")).otherwise(F.lit("DEPARTED")).alias("status_code"),
        F.lit(None).cast("string").alias("gate"), "stand", "terminal_code",
    )


def live_seed_if_absent(live: DataFrame, schedule_rows: DataFrame) -> DataFrame:
    """Existing live rows win; schedule rows fill only absent flights."""
    cols = ["flight_id"] + SNAPSHOT_COLUMNS
    existing = live.select(*cols).withColumn("source", F.lit("feed"))
    seeds = (
        schedule_rows.select(*cols)
        .join(live.select("flight_id"), "flight_id", "left_anti")
        .withColumn("source", F.lit("schedule"))
    )
    return existing.unionByName(seeds)


def history_as_of(history: DataFrame, t) -> DataFrame:
    """The version of each flight in force at instant `t` (half-open validity)."""
    ts = F.lit(t).cast("timestamp_ntz")
    return history.filter(
        (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    ).select("flight_id", "seq", "valid_from", "valid_to", "etd", "status_code", "gate")


def history_integrity(history: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """Counts of broken history laws; every count is 0 on a correct history.

    The contiguity check compares each closed version with the next one in
    (valid_from, seq) order, using the same chunked window as the build so a
    flight with a huge history is spread over many tasks.
    """
    h = history.select("flight_id", "seq", "valid_from", "valid_to")
    per_flight = h.groupBy("flight_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open"))
    one_open = per_flight.agg(F.count_if(F.col("open") != 1).alias("n")).select(
        F.lit("one_open_version").alias("check_name"), "n")

    nxt = flight_versions(
        h.select("flight_id", F.col("valid_from").alias("change_ts"), "seq",
                 *[F.lit(None).cast("string").alias(c) for c in TRACKED_COLUMNS]),
        chunk_hours,
    ).select("flight_id", "seq", F.col("valid_to").alias("_next_from"))
    joined = h.dropDuplicates(["flight_id", "seq"]).join(nxt, ["flight_id", "seq"])
    contiguous = joined.agg(
        F.count_if(F.col("valid_to").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next_from"))).alias("n")
    ).select(F.lit("contiguous").alias("check_name"), "n")
    ordered = h.agg(F.count_if(F.col("valid_to") < F.col("valid_from")).alias("n")).select(
        F.lit("ordered").alias("check_name"), "n")
    unique = (
        h.groupBy("flight_id", "seq").count().agg(F.count_if(F.col("count") > 1).alias("n"))
        .select(F.lit("unique_version").alias("check_name"), "n")
    )
    out = one_open.unionByName(contiguous).unionByName(ordered).unionByName(unique)
    return out.select("check_name", F.col("n").cast("long").alias("violations"),
                      (F.col("n") == 0).alias("ok"))


def change_feed_replays(changes: DataFrame) -> DataFrame:
    """Changes received more than once, and whether the copies are identical.

    Distinct whole rows are counted per seq (struct equality treats NULL
    fields as equal), so copies are identical exactly when one variant exists.
    """
    row = F.struct(*[F.col(c) for c in changes.columns])
    return (
        changes.groupBy("seq")
        .agg(
            F.count("*").alias("copies"),
            F.min("flight_id").alias("flight_id"),
            F.count_distinct(row).alias("_variants"),
        )
        .filter(F.col("copies") > 1)
        .select("seq", "flight_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def change_lateness(changes: DataFrame, seq_chunk: int = 100_000) -> DataFrame:
    """Per airline: distinct changes, changes that arrived late, and the worst lateness.

    A change is late when an earlier-arrived change (smaller seq) of the same
    flight has a later change_ts.  The running maximum of change_ts in seq
    order is computed per (flight, seq chunk) and carried across chunks with a
    small per-chunk summary, so one huge flight does not become one task.
    """
    # Arrival-order chunks: seq ranges of a fixed width.
    keyed = changes.select("flight_id", "airline_code", "seq", "change_ts").withColumn(
        "_chunk", F.coalesce(F.floor(F.col("seq") / F.lit(seq_chunk)).cast("long"), F.lit(-1).cast("long")))
    d = keyed.repartition("flight_id", "_chunk").dropDuplicates(["flight_id", "_chunk", "seq"])
    w = Window.partitionBy("flight_id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_in", F.max("change_ts").over(w))
    # Replays do not change a maximum, so the chunk summary is aggregated map-side from the input.
    summary = keyed.groupBy("flight_id", "_chunk").agg(F.max("change_ts").alias("_chunk_max"))
    ws = Window.partitionBy("flight_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("flight_id", "_chunk", F.max("_chunk_max").over(ws).alias("_max_before"))
    d = d.join(summary, ["flight_id", "_chunk"], "left")
    latest_before = F.greatest("_max_in", "_max_before")
    late = latest_before > F.col("change_ts")
    d = d.withColumn("_late_min", F.when(late, minutes_between(F.col("change_ts"), latest_before)))
    return d.groupBy("airline_code").agg(
        F.count("*").alias("changes"),
        F.count("_late_min").alias("late_changes"),
        F.max("_late_min").alias("max_lateness_min"),
    )
