"""Assignment of rostered staff to tasks, without booking anyone twice.

Who is on one task cannot be on another that overlaps it, so the choices exclude each other.  They are made in rounds:

1. The tasks and the free time of each role are dealt to crews of bounded size.  A crew goes through its tasks by start and
   gives each one people who are free for all of it; they are free again when the task ends.
2. People who work in several roles may get tasks from several crews.  They take those that end before the next one begins.
3. Tasks that nobody free could do, and free time in which nobody is needed, are left out from then on.

What is left shrinks quickly and is dealt anew in each round, until no task is left that someone free could do.  No role, day
or person is solved in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.store import ensure_checkpoint_dir

HOUR = 3_600_000_000
OFFER = ["staff_id", "duty", "req_id", "start", "end"]
OFFER_SCHEMA = ", ".join(f"{column} bigint" for column in OFFER)


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def _offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offer each task to as many people as it needs, those first whose free time ends soonest.

    Rows come sorted by role and crew, then by start, people before tasks; people have no ``needed``.
    """
    crew, free, later, busy = None, [], [], {}
    for batch in batches:
        offers = []
        for *here, start, _, end, needed, key, duty in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if here != crew:
                # Free time that has begun, by its end; free time that begins when a task ends; until when people are on a task.
                crew, free, later, busy = here, [], [], {}
            if needed is None:
                insort(free, (end, key, duty))
                continue
            while later and later[0][0] <= start:
                insort(free, heappop(later)[1])
            del free[:bisect_left(free, (start,))]
            first = bisect_left(free, (end,))
            while needed and first < len(free):
                until, person, its_duty = stretch = free.pop(first)
                back = busy.get((person, its_duty), start)  # shifts of one person can overlap
                if back <= start:
                    offers.append((person, its_duty, key, start, end))
                    back = busy[person, its_duty] = end
                    needed -= 1
                if back < until:
                    heappush(later, (back, stretch))
        columns = zip(*offers, strict=True) if offers else [[]] * len(OFFER)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=OFFER)


def _duties(rosters: DataFrame, first: int, last: int) -> DataFrame:
    """Time each person can work in a role: staff_id, duty, role, start, end, cut to the time in which there are tasks.

    A duty is a run of shifts of one person that overlap each other, named by its start; tasks of different duties never
    collide.  Shifts that lie within another one of the same person and role add nothing and are left out.
    """
    # Dealt by person once, for the distinct shifts and both windows.
    shifts = rosters.filter("staff_id is not null and role is not null").repartition("staff_id").select(
        "staff_id", "role", F.greatest(_micros("shift_start"), F.lit(first)).alias("start"),
        F.least(_micros("shift_end"), F.lit(last)).alias("end"), F.col("shift_start").isNotNull().alias("_from"),
        F.col("shift_end").isNotNull().alias("_to")).filter("_from and _to and start < end").drop("_from", "_to").distinct()
    before = Window.partitionBy("staff_id", "role").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    shifts = shifts.withColumn("_covered", F.max("end").over(before)).filter("_covered is null or _covered < end")
    order = Window.partitionBy("staff_id").orderBy("start", "end", "role")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") >= F.max("end").over(earlier), F.lit(True))
    return (shifts.withColumn("_opens", F.when(opens, F.col("start")))
            .withColumn("duty", F.last("_opens", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("staff_id", "duty", "role", "start", "end"))


def _still_free(free: DataFrame, taken: DataFrame) -> DataFrame:
    """What is left of each stretch of free time between the tasks taken in its duty."""
    busy = taken.groupBy("staff_id", "duty").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_busy"))
    gaps = F.expr("""
        filter(zip_with(concat(array(start), transform(_inside, b -> b.end)),
                        concat(transform(_inside, b -> b.start), array(end)),
                        (a, b) -> struct(greatest(a, start) AS start, least(b, end) AS end)), g -> g.start < g.end)""")
    return (free.join(busy, ["staff_id", "duty"], "left")
            .withColumn("_inside", F.expr("coalesce(filter(_busy, b -> b.start < end and b.end > start), array())"))
            .select("staff_id", "duty", "role", F.explode(gaps).alias("_gap"))
            .select("staff_id", "duty", "role", "_gap.start", "_gap.end"))


def _still_short(tasks: DataFrame, taken: DataFrame) -> DataFrame:
    """Tasks that need more people than took them, with the number still needed."""
    staffed = taken.groupBy("req_id").agg(F.count("*").alias("_staffed"))
    return (tasks.join(staffed, "req_id", "left")
            .withColumn("needed", (F.col("needed") - F.coalesce("_staffed", F.lit(0))).cast("int"))
            .filter("needed > 0").drop("_staffed"))


def _matching(short: DataFrame, free: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Only tasks that some free stretch covers, and only stretches that cover some task.

    One covers a task if, of all stretches of the role that begin by its start, the one that ends last lasts to its end.
    These ends are found hour by hour and carried from hour to hour, so no task reads a whole role.
    """
    nothing = F.lit(None).cast("long")
    times = (free.select("role", "start", F.col("end").alias("reach"), nothing.alias("due"))
             .union(short.select("role", "start", nothing, "end"))
             .groupBy("role", "start").agg(F.max("reach").alias("reach"), F.min("due").alias("due"))
             .withColumn("hour", F.floor(F.col("start") / HOUR)))
    by_hour = Window.partitionBy("role").orderBy("hour")
    hours = times.groupBy("role", "hour").agg(F.max("reach").alias("reach"), F.min("due").alias("due")).select(
        "role", "hour", F.max("reach").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("due").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    by_start = Window.partitionBy("role", "hour").orderBy("start")
    times = times.join(hours, ["role", "hour"]).select(
        "role", "start",
        F.greatest("_before", F.max("reach").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).alias("_reach"),
        F.least("_after", F.min("due").over(by_start.rowsBetween(0, Window.unboundedFollowing))).alias("_due")).checkpoint()
    return (short.join(times.select("role", "start", "_reach"), ["role", "start"]).filter("_reach >= end").drop("_reach"),
            free.join(times.select("role", "start", "_due"), ["role", "start"]).filter("_due <= end").drop("_due"))


def assign_staff(requirements: DataFrame, rosters: DataFrame, rows_per_task: int = 20_000) -> DataFrame:
    """Tasks and the people assigned to them: req_id, staff_id, flight_id, role, assigned_start, assigned_end.

    A task needs people if it ends after it starts and required_staff is above 0.  A person can do it during a shift in
    exactly its role that covers it.  Nobody is on two tasks that overlap, no task has more people than it requires, and
    none is short of people while someone who can do it is free.  Rows with a NULL id, role or time take no part.
    """
    spark = requirements.sparkSession
    ensure_checkpoint_dir(spark)
    wanted = requirements.filter("start_time < end_time and required_staff > 0 and role is not null")
    short = wanted.select("req_id", "role", _micros("start_time").alias("start"), _micros("end_time").alias("end"),
                          F.col("required_staff").alias("needed"))
    assigned = spark.createDataFrame([], OFFER_SCHEMA)
    first, last = short.agg(F.min("start"), F.max("end")).first()
    if first is not None:
        free, number = _duties(rosters, first, last).checkpoint(), 0
        while not short.isEmpty():
            taken = _round(short, free, number, rows_per_task).checkpoint()
            assigned, number = assigned.union(taken), number + 1
            short, free = _still_short(short, taken).checkpoint(), _still_free(free, taken).checkpoint()
            short, free = (rows.checkpoint() for rows in _matching(short, free))
    return wanted.join(assigned.select("req_id", "staff_id"), "req_id").select(
        "req_id", "staff_id", "flight_id", "role", F.col("start_time").alias("assigned_start"),
        F.col("end_time").alias("assigned_end"))


def _round(short: DataFrame, free: DataFrame, number: int, rows_per_task: int) -> DataFrame:
    """One round of offers, made crew by crew; returns the offers taken.

    People move on by one crew from round to round, so each meets every task if nothing else changes.
    """
    tasks = short.groupBy("role").agg(F.count("*").alias("_tasks"))
    people = free.groupBy("role").agg(F.count("*").alias("_people"))
    crews = F.broadcast(tasks.join(people, "role").select(
        "role", F.ceil((F.col("_tasks") + F.col("_people")) / rows_per_task).alias("crews")))
    place = ["role", "crew"]
    rows = short.join(crews, "role").select(
        "role", F.pmod(F.hash("req_id"), "crews").alias("crew"), "start", F.lit(True).alias("is_task"), "end", "needed",
        F.col("req_id").alias("key"), F.lit(None).cast("long").alias("duty"))
    rows = rows.union(free.join(crews, "role").select(
        "role", F.pmod(F.hash("staff_id", "duty").cast("long") + F.lit(number), "crews"), "start", F.lit(False), "end",
        F.lit(None).cast("int"), "staff_id", "duty"))
    sorted_rows = rows.repartition(*place).sortWithinPartitions(*place, "start", "is_task", "end", "key")
    offers = sorted_rows.mapInArrow(_offers, OFFER_SCHEMA)
    by_end = Window.partitionBy("staff_id", "duty").orderBy("end", "start", "req_id")
    return offers.withColumn("_before", F.lag("end").over(by_end)).filter("_before is null or _before <= start").drop("_before")
