"""Jobs that apply, load or trace incoming rows: notices, price sheets, bag incidents and sourcing options."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tarmac.operators import notices as N
from tarmac.operators.nearest import nearest_rows
from tarmac.plans import ground_jobs, history_jobs, notice_jobs, procurement_jobs, sourcing_jobs
from tarmac.sources.loading import Stamp, stored_schema
from tarmac.sources.schemas import SCHEMAS
from tarmac.sources.store import Store, shared_dir
from tarmac.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("flight_notice_updates", notice_jobs.flight_notice_updates, notice_jobs.FLIGHT_NOTICE_UPDATES_SQL),
    ("missing_bag_trace", ground_jobs.missing_bag_trace, ground_jobs.MISSING_BAG_TRACE_SQL),
    ("price_sheet_load", sourcing_jobs.price_sheet_load, sourcing_jobs.PRICE_SHEET_LOAD_SQL),
    ("sourcing_comparison", sourcing_jobs.sourcing_comparison, sourcing_jobs.SOURCING_COMPARISON_SQL),
]
DAY = dt.date(2026, 3, 10)


def at(h, m=0):
    return dt.datetime(2026, 3, 10, h, m)


@pytest.fixture
def store(spark, request):
    return Store(spark, f"{shared_dir(spark)}/intake-tests/{request.node.name}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)


def _live(spark, *flights):
    """Flights made up for the test: (flight_id, number, etd, status)."""
    rows = [(i, number, DAY, "AA", "DXB", "LHR", None, None, etd, None, None, None, status, "A1", None, None, at(6))
            for i, number, etd, status in flights]
    return spark.createDataFrame(rows, history_jobs.LIVE_SCHEMA)


def test_notices_build_on_each_other_across_days(spark):
    live = _live(spark, (1, "X1", at(10), "SCHED"), (2, "X1", None, "SCHED"), (3, "X2", at(10), "SCHED"))
    # Notices made up for the test: the second was filed first, and the last comes days later.
    notices = spark.createDataFrame(
        [(2, "X1", DAY, 10, "BOARDING", None, None, at(9), "b"), (5, "X1", DAY, 20, "DELAYED", None, None, at(8), "a"),
         (6, "X1", DAY, None, None, None, None, at(9), "c"), (7, "X1", DAY, -30, None, None, None, dt.datetime(2026, 3, 14), None),
         (8, "X1", None, 5, None, None, None, at(9), "d")], SCHEMAS["flight_notices"])
    matched = N.matched_notices(live, notices)
    found = sorted((r.flight_id, r.change_ts, r.notice_id, r.etd, r.status_code, r.change_reason, r.gate)
                   for r in N.notice_changes(matched).collect() if r.flight_id == 1)
    assert [row[2:] for row in found] == [
        (5, at(10, 20), "DELAYED", "ETD_CHANGE", "A1"), (2, at(10, 30), "BOARDING", "ETD_CHANGE", "A1"),
        (6, at(10, 30), "BOARDING", "OTHER_UPDATE", "A1"), (7, at(10), "BOARDING", "ETD_CHANGE", "A1")]
    without_etd = {r.notice_id: r.change_reason for r in N.notice_changes(matched).filter("flight_id = 2").collect()}
    assert without_etd == {5: "STATUS_CHANGE", 2: "STATUS_CHANGE", 6: "OTHER_UPDATE", 7: "OTHER_UPDATE"}
    after = {r.flight_id: (r.etd, r.status_code, r.last_update_ts) for r in N.live_after_notices(live, matched).collect()}
    assert after == {1: (at(10), "BOARDING", dt.datetime(2026, 3, 14)), 2: (None, "BOARDING", dt.datetime(2026, 3, 14)),
                     3: (at(10), "SCHED", at(6))}


def test_notice_changes_merge_into_history(spark, data_root, store):
    data_dir = os.path.join(data_root, "odd")
    changes = read_table(spark, data_dir, "flight_changes")
    history_jobs.build_history(store, changes)
    before = history_jobs.read_history(store).count()
    store.write(history_jobs.flight_live_state(spark, data_dir), history_jobs.LIVE_TABLE)
    records = notice_jobs.apply_notices(store, read_table(spark, data_dir, "flight_notices"), 10 ** 12)
    history_jobs.merge_history(store, records.select(SCHEMAS["flight_changes"].fieldNames()))
    history = history_jobs.read_history(store)
    assert history.count() == before + records.count() > before
    assert all(r.ok for r in history_jobs.H.history_integrity(history).collect())
    live = store.read(history_jobs.LIVE_TABLE, history_jobs.LIVE_SCHEMA)
    last = records.groupBy("flight_id").agg({"seq": "max"}).withColumnRenamed("max(seq)", "seq").join(records, ["flight_id", "seq"])
    assert last.select("flight_id", "etd", "status_code").exceptAll(live.select("flight_id", "etd", "status_code")).isEmpty()


def test_nearest_rows_cross_chunk_borders_and_settle_ties(spark):
    rows = spark.createDataFrame(
        [("k", at(8), 1, "a"), ("k", at(8), 2, None), ("k", at(8), 2, "b"), ("k", at(8), 2, "b"), ("k", at(12), 5, None),
         ("k", at(12), None, "z"), (None, at(9), 9, "n"), ("k", None, 9, "n")], "key string, t timestamp_ntz, n int, s string")
    probes = spark.createDataFrame(
        [(1, "k", at(7)), (2, "k", at(8)), (3, "k", at(11)), (4, "k", at(12)), (5, "k", dt.datetime(2027, 1, 1)), (6, None, at(9)),
         (7, "k", None), (8, "other", at(9)), (8, "other", at(9))], "id int, key string, asked timestamp_ntz")
    for hours in (1, 5, 10_000):
        found = sorted((r.id, r.before and (r.before.n, r.before.s), r.after and (r.after.n, r.after.s)) for r in
                       nearest_rows(probes, rows, "key", "asked", "t", ["n", "s"], hours).collect())
        assert found == [(1, None, (2, "b")), (2, (2, "b"), (5, None)), (3, (2, "b"), (5, None)), (4, (5, None), None),
                         (5, (5, None), None), (6, None, None), (7, None, None), (8, None, None), (8, None, None)]


def test_price_sheets_continue_ids_and_keep_old_files(spark, store):
    """Codes, contracts and prices made up for the test."""
    suppliers = spark.createDataFrame([(3, "S", "n", None, None, None, None), (2, "S", "n", None, None, None, None),
                                       (4, "T", "n", None, None, None, None)], SCHEMAS["suppliers"])
    parts = spark.createDataFrame([(7, "P", None, None, None, None, None), (8, "P", None, None, None, None, None)], SCHEMAS["parts"])
    store.write(spark.createDataFrame([(10, 2, "OLD", DAY, None, "USD", None, None, None, None)], SCHEMAS["contracts"]), "contracts")
    store.write(spark.createDataFrame([(50, 10, 7, DAY, None, Decimal("1"), "USD")], SCHEMAS["contract_prices"]), "contract_prices")

    def sheet(row, contract, supplier="S", part="P", start=DAY):
        return row, contract, supplier, part, start, None, "EUR", DAY, None, Decimal("2.5")

    def load(*rows):
        stamp = Stamp("loader", at(5))
        out = sourcing_jobs.load_price_sheets(store, spark.createDataFrame(list(rows), SCHEMAS["price_sheets"]), suppliers, parts, stamp)
        return sorted((r.sheet_row_id, r.contract_id, r.supplier_id, r.part_id, r.is_new_contract) for r in out.collect())

    assert load(sheet(1, "B"), sheet(2, "A", "T"), sheet(3, "B", "T"), sheet(4, "OLD"), sheet(5, "C", "?"), sheet(6, "C", start=None),
                sheet(7, None)) == [(1, 11, 2, 7, True), (2, 12, 4, 7, True), (4, 10, 2, 7, False)]
    old_files = set(store._current_folders("contract_prices"))
    assert load(sheet(8, "B"), sheet(9, "D")) == [(8, 11, 2, 7, False), (9, 13, 2, 7, True)]
    assert old_files < set(store._current_folders("contract_prices"))
    prices = store.read("contract_prices", stored_schema("contract_prices"))
    assert sorted(r.contract_price_id for r in prices.collect()) == [50, 51, 52, 53, 54, 55]
    contracts = {r.contract_id: (r.pbth_flag, r.remarks, r.loaded_by, r.loaded_at)
                 for r in store.read("contracts", stored_schema("contracts")).collect()}
    assert contracts[10] == (None, None, None, None)  # an explicit NULL stays
    assert contracts[11] == contracts[13] == (False, None, "loader", at(5))
    reasons = {r.sheet_row_id: r.reason for r in store.read("price_sheets_rejected").collect()}
    assert reasons == {3: "supplier of another contract", 5: "unknown supplier_code", 6: "no start_date", 7: "no contract_code"}


def test_loading_scenarios_again_writes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = sorted(r.scenario_id for r in procurement_jobs.lcc_scenario_load(spark, data_dir).collect())
    store = procurement_jobs.data_store(spark, data_dir)
    folders = store._current_folders(procurement_jobs.SCENARIO_TABLE)
    assert sorted(r.scenario_id for r in procurement_jobs.lcc_scenario_load(spark, data_dir).collect()) == first
    assert store._current_folders(procurement_jobs.SCENARIO_TABLE) == folders
