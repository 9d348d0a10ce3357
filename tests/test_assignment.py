"""Laws of the staff assignment, checked against all tasks and people."""

import datetime as dt
import os
import random

import pytest

from tarmac.operators import assignment
from tarmac.operators.assignment import assign_staff
from tarmac.sources.schemas import SCHEMAS

START = dt.datetime(2026, 3, 10)

# Every way a plan could break a law, as rows of (law, number).
BROKEN_LAWS_SQL = """
WITH t AS (SELECT * FROM task_requirements WHERE start_time < end_time AND required_staff > 0),
can AS (SELECT DISTINCT req_id, staff_id FROM t JOIN rosters r
        ON r.role = t.role AND shift_start <= start_time AND end_time <= shift_end WHERE staff_id IS NOT NULL),
on_task AS (SELECT req_id, count(*) AS n FROM plan GROUP BY req_id),
short AS (SELECT t.* FROM t LEFT JOIN on_task USING (req_id) WHERE coalesce(n, 0) < required_staff)
SELECT 'cannot do it' AS law, count(*) AS n FROM (SELECT req_id, staff_id FROM plan EXCEPT SELECT * FROM can)
UNION ALL SELECT 'other values', count(*) FROM (
  SELECT req_id, flight_id, role, assigned_start, assigned_end FROM plan
  EXCEPT SELECT req_id, flight_id, role, start_time, end_time FROM t)
UNION ALL SELECT 'too many', count(*) FROM on_task JOIN t USING (req_id) WHERE n > required_staff
UNION ALL SELECT 'twice', count(*) FROM (SELECT req_id, staff_id FROM plan GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'overlap', count(*) FROM plan a JOIN plan b ON a.staff_id = b.staff_id AND a.req_id < b.req_id
  AND a.assigned_start < b.assigned_end AND b.assigned_start < a.assigned_end
UNION ALL SELECT 'someone was free', count(*) FROM short s JOIN can USING (req_id) WHERE NOT EXISTS (
  SELECT 1 FROM plan p WHERE p.staff_id = can.staff_id
  AND (p.req_id = s.req_id OR (p.assigned_start < s.end_time AND s.start_time < p.assigned_end)))
"""


def assert_keeps_laws(plan, con):
    con.register("plan", plan.toPandas())
    broken = {law: n for law, n in con.execute(BROKEN_LAWS_SQL).fetchall() if n}
    assert not broken, broken


@pytest.mark.parametrize("rows_per_task", [20_000, 7])
def test_random_days_keep_all_laws(spark, rows_per_task):
    """Tasks and shifts made up for the test: two roles, people with several overlapping shifts, and busy hours."""
    import duckdb

    rng = random.Random(rows_per_task)

    def span(longest):
        start = START + dt.timedelta(minutes=rng.randrange(0, 2400, 5))
        return start, start + dt.timedelta(minutes=rng.randrange(-5, longest, 5))

    tasks = [(i, i % 9, rng.choice(["A", "B", "a", None]), None, *span(200), rng.choice([None, 0, 1, 2, 5])) for i in range(150)]
    shifts = [(i, rng.choice([None, *range(25)]), "n", rng.choice(["A", "B"]), None, *span(700)) for i in range(80)]
    shifts += [(100 + i, *row[1:]) for i, row in enumerate(shifts[:10])]
    requirements = spark.createDataFrame(tasks, SCHEMAS["task_requirements"])
    rosters = spark.createDataFrame(shifts, SCHEMAS["rosters"])
    con = duckdb.connect()
    con.register("task_requirements", requirements.toPandas())
    con.register("rosters", rosters.toPandas())
    assert_keeps_laws(assign_staff(requirements, rosters, rows_per_task), con)


def test_nothing_to_assign(spark):
    requirements = spark.createDataFrame([], SCHEMAS["task_requirements"])
    rosters = spark.createDataFrame([], SCHEMAS["rosters"])
    assert assign_staff(requirements, rosters).count() == 0


def test_free_time_is_dealt_once_however_long(spark, monkeypatch):
    """Made up for the test: 30 people who are free for 40 days, and tasks at both ends of that time."""
    offers = assignment._offers
    day = dt.timedelta(days=1)
    tasks = [(i, i, "A", None, START + i * 39 * day, START + i * 39 * day + day, 20) for i in range(2)]
    shifts = [(i, i, "n", "A", None, START - day, START + 41 * day) for i in range(30)]
    rows_in = spark.sparkContext.accumulator(0)

    def counted(batches):
        def each():
            for batch in batches:
                rows_in.add(batch.num_rows)
                yield batch
        return offers(each())

    monkeypatch.setattr(assignment, "_offers", counted)
    requirements = spark.createDataFrame(tasks, SCHEMAS["task_requirements"])
    plan = assign_staff(requirements, spark.createDataFrame(shifts, SCHEMAS["rosters"]))
    assert plan.count() == 40
    assert rows_in.value == 32
