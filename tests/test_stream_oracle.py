"""Streaming jobs: final stored results equal the batch definitions, across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tarmac.plans import history_jobs as HJ
from tarmac.plans import stream_jobs as SJ
from tarmac.sources.store import Store
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("flight_history_stream", SJ.flight_history_stream, HJ.FLIGHT_HISTORY_SQL),
    ("flight_live_stream", SJ.flight_live_stream, HJ.FLIGHT_LIVE_STATE_SQL),
    ("hourly_change_counts_stream", SJ.hourly_change_counts_stream, SJ.HOURLY_CHANGE_COUNTS_STREAM_SQL),
    ("bag_scan_counts_stream", SJ.bag_scan_counts_stream, SJ.BAG_SCAN_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write `src` as `parts` files, shuffled so later files carry late and replayed rows."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    paths = []
    for k in range(parts):
        chunk = table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
        path = os.path.join(dst_dir, f"{name}.parquet", f"part-{k:03d}.parquet")
        paths.append((path, chunk))
    return paths


@pytest.mark.parametrize("run,table,sql,reader", [
    (SJ.run_history_stream, "flight_changes", HJ.FLIGHT_HISTORY_SQL,
     lambda store: HJ.read_history(store, SJ.HISTORY_STREAM_TABLE)),
    (SJ.run_live_stream, "flight_changes", HJ.FLIGHT_LIVE_STATE_SQL,
     lambda store: SJ.feeds.read_live(store, SJ.LIVE_STREAM_TABLE)),
    (SJ.run_hourly_stream, "flight_changes", SJ.HOURLY_CHANGE_COUNTS_STREAM_SQL,
     lambda store: SJ.feeds.read_distinct_counts(store, SJ.HOURLY_TABLE, ["hour_start", "airline_code"],
                                                 ["changes", "flights"])),
    (SJ.run_bag_scan_stream, "baggage_scans", SJ.BAG_SCAN_COUNTS_STREAM_SQL,
     lambda store: SJ.feeds.read_distinct_counts(store, SJ.BAG_SCAN_TABLE, ["hour_start", "scan_type"],
                                                 ["scans", "bags"])),
], ids=["history", "live", "hourly", "bag_scans"])
def test_restart_and_many_batches(spark, data_root, run, table, sql, reader):
    """Files arrive in three rounds with a stop and restart between; several micro-batches per round."""
    src = os.path.join(data_root, "odd", f"{table}.parquet")
    feed_dir = tempfile.mkdtemp(prefix="tarmac-feed-")
    store = Store(spark, tempfile.mkdtemp(prefix="tarmac-store-"))
    files = _split_table(src, feed_dir, table, 6)
    for round_files in (files[:2], files[2:5], files[5:]):
        for path, chunk in round_files:
            pq.write_table(chunk, path)
        run(spark, feed_dir, store, max_files=1)
    # A restart with nothing new changes nothing.
    run(spark, feed_dir, store, max_files=1)
    con = duckdb_over(os.path.join(data_root, "odd"))
    assert_same_rows(reader(store), con, sql)
