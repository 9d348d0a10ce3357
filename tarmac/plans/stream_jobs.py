"""Streaming jobs: history, live state and hourly counts kept current from file streams.

Each job streams its raw table from `data_dir` with an available-now
trigger (process everything present, then stop) and returns the stored
result.  Checkpoints sit next to the stored tables, so running a job again
resumes from where it stopped: new files are processed, old ones are not
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.history_jobs import read_history
from tarmac.sources.store import Store, data_store
from tarmac.sources.tables import stream_table
from tarmac.streaming import feeds

HISTORY_STREAM_TABLE = "flight_history_streamed"
LIVE_STREAM_TABLE = "flights_live_streamed"
HOURLY_TABLE = "hourly_change_counts"
BAG_SCAN_TABLE = "bag_scan_counts"

HOURLY_CHANGE_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', change_ts) AS hour_start, airline_code, count(DISTINCT seq)::BIGINT AS changes,
       count(DISTINCT flight_id)::BIGINT AS flights
FROM flight_changes GROUP BY ALL
"""

BAG_SCAN_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', scan_time) AS hour_start, scan_type, count(*)::BIGINT AS scans,
       count(DISTINCT bag_tag)::BIGINT AS bags
FROM (SELECT DISTINCT * FROM baggage_scans) GROUP BY ALL
"""


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Deduplication state grows with the feed (late rows of any age count), so unless the
    session chose a state store, keep it in RocksDB on local disk rather than in JVM memory.
    A checkpoint keeps the provider it was started with."""
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def _checkpoint(store: Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def run_history_stream(spark: SparkSession, data_dir: str, store: Store, max_files: int | None = None) -> None:
    changes = stream_table(spark, data_dir, "flight_changes", max_files)
    feeds.history_stream(changes, store, HISTORY_STREAM_TABLE, _checkpoint(store, "history")).awaitTermination()


def run_live_stream(spark: SparkSession, data_dir: str, store: Store, max_files: int | None = None) -> None:
    changes = stream_table(spark, data_dir, "flight_changes", max_files)
    feeds.live_stream(changes, store, LIVE_STREAM_TABLE, _checkpoint(store, "live")).awaitTermination()


def run_hourly_stream(spark: SparkSession, data_dir: str, store: Store, max_files: int | None = None) -> None:
    _prefer_rocksdb(spark)
    changes = stream_table(spark, data_dir, "flight_changes", max_files)
    feeds.await_all(feeds.hourly_change_stream(changes, store, HOURLY_TABLE, _checkpoint(store, "hourly")))


def run_bag_scan_stream(spark: SparkSession, data_dir: str, store: Store, max_files: int | None = None) -> None:
    _prefer_rocksdb(spark)
    scans = stream_table(spark, data_dir, "baggage_scans", max_files)
    feeds.await_all(feeds.bag_scan_count_stream(scans, store, BAG_SCAN_TABLE, _checkpoint(store, "bag_scans")))


def flight_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = data_store(spark, data_dir)
    run_history_stream(spark, data_dir, store)
    return read_history(store, HISTORY_STREAM_TABLE)


def flight_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = data_store(spark, data_dir)
    run_live_stream(spark, data_dir, store)
    return feeds.read_live(store, LIVE_STREAM_TABLE)


def hourly_change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = data_store(spark, data_dir)
    run_hourly_stream(spark, data_dir, store)
    return feeds.read_distinct_counts(store, HOURLY_TABLE, ["hour_start", "airline_code"], ["changes", "flights"])


def bag_scan_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = data_store(spark, data_dir)
    run_bag_scan_stream(spark, data_dir, store)
    return feeds.read_distinct_counts(store, BAG_SCAN_TABLE, ["hour_start", "scan_type"], ["scans", "bags"])
