"""Ground operations: turnaround times, milestone phases and baggage flows.

Everything here is an aggregation keyed by flight, airline, bag or day, so
each result is one or two hash aggregations with a partial map-side phase;
an airline or flight holding a large share of rows is combined per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.timecols import epoch_hours, minutes_between
from tarmac.operators.nearest import nearest_rows

# The standard ground-handling milestones, in the order they usually occur.
MILESTONES = [
    "DOCK_ON", "DOORS_OPEN", "FIRST_BAG_OFF", "LAST_BAG_OFF", "CLEANING_ON", "CLEANING_COMPLETE",
    "CATERING_ON", "FUELING_COMPLETE", "BOARDING_START", "BOARDING_COMPLETE", "DOORS_CLOSED",
]

# Turnaround phases as (output column, starting milestone, ending milestone).
PHASES = [
    ("dock_to_doors_closed_min", "DOCK_ON", "DOORS_CLOSED"),
    ("unloading_min", "FIRST_BAG_OFF", "LAST_BAG_OFF"),
    ("cleaning_min", "CLEANING_ON", "CLEANING_COMPLETE"),
    ("boarding_min", "BOARDING_START", "BOARDING_COMPLETE"),
]
PHASE_COLUMNS = [p for p, _, _ in PHASES]


def distinct_flights(flights: DataFrame, columns: list[str]) -> DataFrame:
    """The schedule's flights once each (rows sharing flight_id are copies)."""
    cols = list(dict.fromkeys(["flight_id"] + columns))
    return flights.select(*cols).dropDuplicates(["flight_id"])


def turnarounds(flights: DataFrame) -> DataFrame:
    """ATD - ATA in minutes for flights with both actuals (is_turnaround ignored)."""
    f = flights.select("flight_id", "airline_code", "ata", "atd").filter(
        F.col("ata").isNotNull() & F.col("atd").isNotNull()
    )
    return distinct_flights(f, ["airline_code", "ata", "atd"]).withColumn(
        "turnaround_min", minutes_between("ata", "atd"))


def turnaround_by_airline(flights: DataFrame) -> DataFrame:
    """Turnaround statistics per airline, fastest average first."""
    return (
        turnarounds(flights)
        .groupBy("airline_code")
        .agg(
            F.count("*").alias("flights"),
            F.avg("turnaround_min").alias("avg_turnaround_min"),
            F.min("turnaround_min").alias("min_turnaround_min"),
            F.max("turnaround_min").alias("max_turnaround_min"),
        )
        .orderBy(F.asc_nulls_last("avg_turnaround_min"), F.asc_nulls_last("airline_code"))
    )


def turnaround_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate turnaround percentiles per airline (rank error about 1/accuracy)."""
    q = F.percentile_approx("turnaround_min", [0.5, 0.9, 0.99], accuracy)
    return (
        turnarounds(flights).groupBy("airline_code")
        .agg(F.count("*").alias("flights"), q.alias("_q"))
        .select("airline_code", "flights", F.col("_q")[0].alias("p50_min"),
                F.col("_q")[1].alias("p90_min"), F.col("_q")[2].alias("p99_min"))
    )


def punctuality_by_airline(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay against schedule per airline; early is negative."""
    f = distinct_flights(flights, ["airline_code", "std", "atd", "sta", "ata"])
    dep = minutes_between("std", "atd")
    arr = minutes_between("sta", "ata")
    return f.groupBy("airline_code").agg(
        F.count(dep).alias("dep_flights"), F.avg(dep).alias("avg_dep_delay_min"),
        F.count(arr).alias("arr_flights"), F.avg(arr).alias("avg_arr_delay_min"),
    )


def stand_conflicts(flights: DataFrame, chunk_hours: int = 24) -> DataFrame:
    """Flights that arrive at a stand that others have not left yet: how many are there, and when the last one leaves.

    Arrivals and departures of a stand are counted up and down in time order, so the work grows with the flights and not
    with their pairs.  A busy stand is split by time: each chunk starts from the sums of the chunks before it.  Of
    flights that arrive at the same moment, the one with the smaller flight_id counts as being there first.  Flights
    without a stand or an actual time, or that leave before they arrive, take no part.
    """
    f = distinct_flights(flights, ["stand", "ata", "atd"]).filter("stand is not null and atd > ata")
    moves = f.select("stand", "flight_id", "ata", "atd", F.explode(F.array(
        F.struct(F.col("ata").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("atd").alias("at"), F.lit(-1).alias("step")))).alias("_m"))
    moves = moves.select("stand", "flight_id", "ata", "_m.*", F.when(F.col("_m.step") == 1, F.col("atd")).alias("leaves"),
                         F.floor(epoch_hours("_m.at") / F.lit(chunk_hours)).alias("chunk"))

    def before(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    chunks = moves.groupBy("stand", "chunk").agg(F.sum("step").alias("step"), F.max("leaves").alias("leaves"))
    earlier = before(Window.partitionBy("stand").orderBy("chunk"))
    chunks = chunks.select("stand", "chunk", F.sum("step").over(earlier).alias("_there"),
                           F.max("leaves").over(earlier).alias("_until"))
    inside = before(Window.partitionBy("stand", "chunk").orderBy("at", "step", "flight_id"))
    there = F.coalesce("_there", F.lit(0)) + F.coalesce("_there_in", F.lit(0))
    return (moves.withColumn("_there_in", F.sum("step").over(inside)).withColumn("_until_in", F.max("leaves").over(inside))
            .filter("step = 1").join(chunks, ["stand", "chunk"])
            .select("flight_id", "stand", "ata", there.alias("flights_there"),
                    F.greatest("_until", "_until_in").alias("occupied_until"))
            .filter("flights_there > 0"))


def _first_time(event_type: str) -> Column:
    return F.min(F.when(F.col("event_type") == event_type, F.col("event_time")))


def turnaround_timeline(events: DataFrame) -> DataFrame:
    """Per flight, minutes of each phase from the first event of each milestone."""
    needed = sorted({m for _, a, b in PHASES for m in (a, b)})
    times = events.groupBy("flight_id").agg(*[_first_time(m).alias(m) for m in needed])
    return times.select("flight_id", *[minutes_between(a, b).alias(p) for p, a, b in PHASES])


def phases_by_airline(timeline: DataFrame, flights: DataFrame) -> DataFrame:
    f = distinct_flights(flights, ["airline_code"])
    j = timeline.join(f, "flight_id")
    return j.groupBy("airline_code").agg(
        F.count("*").alias("flights"), *[F.avg(p).alias(f"avg_{p}") for p in PHASE_COLUMNS])


def phase_outliers(timeline: DataFrame, flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Turnaround phases that took longer than the 90th percentile of the flight's airline.

    The percentile is approximate (rank error about 1/accuracy) and merges map-side, so an airline with a large share
    of the flights is no hot group; the limits, one row per airline and phase, are joined back to the phases.
    """
    names = [F.struct(F.lit(c.removesuffix("_min")).alias("phase"), F.col(c).alias("duration_min")) for c in PHASE_COLUMNS]
    phases = (timeline.join(distinct_flights(flights, ["airline_code"]), "flight_id")
              .select("flight_id", "airline_code", F.inline(F.array(*names))).filter("duration_min is not null"))
    limits = phases.groupBy(F.col("airline_code").alias("_airline"), F.col("phase").alias("_phase")).agg(
        F.percentile_approx("duration_min", 0.9, accuracy).alias("p90_min"))
    same_group = F.col("airline_code").eqNullSafe(F.col("_airline")) & (F.col("phase") == F.col("_phase"))
    return phases.join(limits, same_group & (F.col("duration_min") > F.col("p90_min"))).select(
        "flight_id", "phase", "airline_code", "duration_min", "p90_min",
        (F.col("duration_min") - F.col("p90_min")).alias("excess_min"))


def missing_milestones(events: DataFrame) -> DataFrame:
    """Flights lacking some standard milestone, with the missing types sorted."""
    standard = sorted(MILESTONES)
    present = events.groupBy("flight_id").agg(
        *[F.max(F.col("event_type") == m).alias(m) for m in standard])
    missing = F.filter(
        F.array(*[F.when(~F.coalesce(F.col(m), F.lit(False)), F.lit(m)) for m in standard]),
        lambda x: x.isNotNull(),
    )
    return (present.select("flight_id", missing.alias("missing"))
            .withColumn("missing_count", F.size("missing").cast("int"))
            .filter(F.col("missing_count") > 0))


def milestone_resends(events: DataFrame) -> DataFrame:
    """(flight, milestone) pairs reported more than once."""
    return (
        events.groupBy("flight_id", "event_type")
        .agg(F.count("*").alias("events"), F.min("event_time").alias("first_time"),
             F.max("event_time").alias("last_time"))
        .filter(F.col("events") > 1)
        .withColumn("spread_min", minutes_between("first_time", "last_time"))
    )


# -- baggage ---------------------------------------------------------------------

def bag_offloads(scans: DataFrame) -> DataFrame:
    """Per (bag_tag, flight_id) with an OFFLOAD scan: earliest offload, transfer flag,
    and the earliest ONLOAD_TRANS at or after it.

    The onload search joins the small per-bag offload summary back to the
    onload scans (a NULL bag tag is its own bag, as in the grouping), then
    takes a conditional minimum; repeated scans do not change either minimum.
    """
    s = scans.select("bag_tag", "flight_id", "scan_type", "scan_time", "is_transfer")
    per_bag = (
        s.groupBy("bag_tag", "flight_id")
        .agg(
            F.max(F.col("scan_type") == "OFFLOAD").alias("_has_offload"),
            F.min(F.when(F.col("scan_type") == "OFFLOAD", F.col("scan_time"))).alias("offload_time"),
            F.max(F.coalesce(F.col("is_transfer"), F.lit(False))).alias("is_transfer_bag"),
        )
        .filter(F.col("_has_offload"))
        .drop("_has_offload")
    )
    onloads = s.filter((F.col("scan_type") == "ONLOAD_TRANS") & F.col("scan_time").isNotNull()).select(
        F.col("bag_tag").alias("_tag"), F.col("flight_id").alias("_fid"), F.col("scan_time").alias("_on"))
    cond = (
        per_bag["bag_tag"].eqNullSafe(onloads["_tag"])
        & per_bag["flight_id"].eqNullSafe(onloads["_fid"])
        & (onloads["_on"] >= per_bag["offload_time"])
    )
    return (
        per_bag.join(onloads, cond, "left")
        .groupBy("bag_tag", "flight_id", "offload_time", "is_transfer_bag")
        .agg(F.min("_on").alias("onload_time"))
    )


def baggage_dwell(scans: DataFrame) -> DataFrame:
    b = bag_offloads(scans)
    return b.select("bag_tag", "flight_id", "offload_time",
                    minutes_between("offload_time", "onload_time").alias("dwell_min"))


def transfer_misconnects(scans: DataFrame) -> DataFrame:
    b = bag_offloads(scans).filter(F.col("is_transfer_bag"))
    return (
        b.groupBy("flight_id")
        .agg(F.count("*").alias("transfer_bags"), F.count_if(F.col("onload_time").isNull()).alias("misconnected"))
        .withColumn("misconnect_rate", F.col("misconnected") / F.col("transfer_bags"))
    )


def bag_scan_dedup(scans: DataFrame) -> DataFrame:
    """Every distinct scan row once (NULLs compare equal)."""
    return scans.distinct()


def bags_per_flight(scans: DataFrame) -> DataFrame:
    """Distinct bags, transfer bags and distinct scans per flight, in two aggregation levels."""
    per_bag = (
        scans.distinct()
        .groupBy("flight_id", "bag_tag")
        .agg(F.count("*").alias("_scans"), F.max(F.coalesce(F.col("is_transfer"), F.lit(False))).alias("_t"))
    )
    return (
        per_bag.groupBy("flight_id")
        .agg(
            F.count("bag_tag").alias("total_bags"),
            F.count_if(F.col("_t") & F.col("bag_tag").isNotNull()).alias("transfer_bags"),
            F.sum("_scans").alias("scans"),
        )
        .select("flight_id", "total_bags", "transfer_bags",
                (F.col("total_bags") - F.col("transfer_bags")).alias("local_bags"), "scans")
    )


def dwell_quantiles_by_terminal(dwell: DataFrame, flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    d = dwell.filter(F.col("dwell_min").isNotNull()).join(distinct_flights(flights, ["terminal_code"]), "flight_id")
    q = F.percentile_approx("dwell_min", [0.5, 0.9], accuracy)
    return (d.groupBy("terminal_code").agg(F.count("*").alias("bags"), q.alias("_q"))
            .select("terminal_code", "bags", F.col("_q")[0].alias("p50_min"), F.col("_q")[1].alias("p90_min")))


def distinct_bags_by_day(scans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Scans and approximate distinct bags per scan date and location."""
    return scans.groupBy(F.to_date("scan_time").alias("scan_date"), "location").agg(
        F.count("*").alias("scans"), F.approx_count_distinct("bag_tag", rsd).alias("approx_bags"))


def baggage_mishandling(bag_flights: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents per 1,000 bags for each flight with a bag count.

    `bag_flights` has (flight_id, total_bags), `incidents` one row per
    incident with its flight_id; incidents are counted before the join.
    """
    per_flight = incidents.groupBy("flight_id").agg(F.count("*").alias("_n"))
    j = bag_flights.join(per_flight, "flight_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select(
        "flight_id", F.col("total_bags").cast("long").alias("total_bags"), n.alias("incidents"),
        F.when(F.col("total_bags") != 0, F.lit(1000.0) * n / F.col("total_bags")).alias("per_1000_bags"),
    )


def bag_count_differences(reports: DataFrame, scans: DataFrame) -> DataFrame:
    """Flights whose latest bag count differs from the distinct bags scanned, or that were never counted.

    Scans are reduced to distinct bags map-side first, so a flight with many scans does not meet one task.
    """
    counted = (reports.filter("report_type = 'COUNT' and flight_id is not null").groupBy("flight_id")
               .agg(F.max_by("total_bags", "report_id").cast("long").alias("counted_bags")))
    scanned = (scans.filter("flight_id is not null").select("flight_id", "bag_tag").distinct()
               .groupBy("flight_id").agg(F.count("bag_tag").alias("_scanned")))
    both = counted.join(scanned, "flight_id", "full").select(
        "flight_id", "counted_bags", F.coalesce("_scanned", F.lit(0)).alias("scanned_bags"))
    return both.filter(~F.col("counted_bags").eqNullSafe(F.col("scanned_bags"))).withColumn(
        "unscanned_bags", F.col("counted_bags") - F.col("scanned_bags"))


def missing_bag_trace(reports: DataFrame, scans: DataFrame) -> DataFrame:
    """Where the bag of each open incident was last seen before the report, and first seen after it."""
    incidents = reports.filter("report_type <> 'COUNT' and status = 'OPEN'").select(
        F.col("report_id").alias("incident_id"), "bag_tag", F.col("report_type").alias("incident_type"), "created_at")
    traced = nearest_rows(incidents, scans, "bag_tag", "created_at", "scan_time", ["flight_id", "scan_type", "location"])
    seen = [F.col(f"{side}.{column}").alias(f"{prefix}_{name}") for side, prefix in (("before", "last"), ("after", "next"))
            for column, name in (("scan_time", "time"), ("flight_id", "flight_id"), ("scan_type", "scan_type"), ("location", "location"))]
    return traced.select(*incidents.columns, *seen)
