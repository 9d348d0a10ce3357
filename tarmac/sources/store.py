"""Stored mart tables on a shared file system.

Each table is a folder of Parquet folders that are never changed once written, and of small version files that list
which of them make up the table:

* `Store.write` stores a whole new table in a folder of its own, optionally verifies it, and publishes a version that
  lists only that folder.
* `Store.append` stores added rows in one more folder, and publishes a version that lists it after the others.
* `Store.replace_partitions` stores only the partitions that a merge or stream recomputed, and publishes a version
  that lists them together with all other partitions of the version before.

Publishing is one rename of the version file, and readers take the newest one.  So they see the old table or the new
one, never a mixture, and a job that stops at any earlier point publishes nothing.  A table has one writer at a time.

The store root lives under the cluster's shared `spark.checkpoint.dir`, so every executor sees the same files and a
lost executor loses nothing.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            value = current.rstrip("/").rsplit("/", 1)[0]
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no other executors: a private folder is shared enough.
        value = tempfile.mkdtemp(prefix="tarmac-shared-")
        spark.sparkContext.setCheckpointDir(f"{value}/rdd-checkpoints")
        value = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; the mart needs a shared folder for its tables")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the shared folder if nothing else has."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


# Partition column that the names of written folders make; readers never see it.
FOLDER_COLUMN = "written"


class Store:
    """Versioned Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _rename(self, src: str, dst: str) -> None:
        s, fs = self._fs(src)
        if not fs.rename(s, self._Path(dst)):
            raise RuntimeError(f"could not publish {src} as {dst}")

    def _delete_own(self, path: str) -> None:
        """Remove a folder this store wrote in the current run."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versions ------------------------------------------------------------
    def _current_folders(self, name: str) -> list[str] | None:
        """Folders that make up the newest version of `name`, relative to the table's own."""
        p, fs = self._fs(f"{self.table_dir(name)}/v*.folders")
        found = fs.globStatus(p)
        if not found:
            return None
        stream = fs.open(max((status.getPath() for status in found), key=lambda path: path.getName()))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()

    def _publish(self, name: str, folders: list[str]) -> None:
        base, token = self.table_dir(name), uuid.uuid4().hex[:12]
        draft = f"{base}/_draft-{token}"
        p, fs = self._fs(draft)
        stream = fs.create(p)
        try:
            stream.write("\n".join(folders).encode())
        finally:
            stream.close()
        self._rename(draft, f"{base}/v{time.time_ns():020d}-{token}.folders")

    def exists(self, name: str) -> bool:
        return self._current_folders(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        folders = self._current_folders(name)
        if folders is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        base = self.table_dir(name)
        reader = self.spark.read.option("basePath", base)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{base}/{folder}" for folder in folders]).drop(FOLDER_COLUMN)

    # -- writes --------------------------------------------------------------
    def _write_folder(self, df: DataFrame, name: str, partition_by: list[str] | None) -> str:
        folder = f"{FOLDER_COLUMN}={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/{folder}")
        return folder

    def _partitions(self, name: str, folder: str, depth: int) -> dict[str, str]:
        """Folder of every partition below `folder`, by its name, such as `op_date=2026-03-01/change_month=2026-03-01`."""
        known = folder.split("/")[1:]
        if len(known) == depth:
            return {"/".join(known): folder}
        p, fs = self._fs(f"{self.table_dir(name)}/{folder}" + "/*=*" * depth)
        found = ["/".join(str(status.getPath()).split("/")[-depth:]) for status in fs.globStatus(p) or []]
        return {partition: f"{folder}/{partition}" for partition in found}

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, verify=None) -> None:
        """Publish `df` as the new version of `name`.

        `verify(written_df)` may raise to stop publication; the written files are then removed and the previous
        version stays current.
        """
        folder = self._write_folder(df, name, partition_by)
        if verify is not None:
            path = f"{self.table_dir(name)}/{folder}"
            try:
                verify(self.spark.read.schema(df.schema).parquet(path))
            except Exception:
                self._delete_own(path)
                raise
        self._publish(name, [folder])

    def append(self, df: DataFrame, name: str) -> int:
        """Publish a version of `name` with the rows of `df` added, and return their number.

        Only these rows are written; the version lists their folder after those of the version before.
        """
        written = Observation()
        folder = self._write_folder(df.observe(written, F.count(F.lit(1)).alias("rows")), name, None)
        rows = written.get["rows"]
        if rows or not self.exists(name):
            self._publish(name, [*(self._current_folders(name) or []), folder])
        else:
            self._delete_own(f"{self.table_dir(name)}/{folder}")
        return rows

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Publish a version of `name` in which the partitions present in `df` are replaced by its rows.

        `df` may be derived from the table itself, as stored files never change.  The list of partitions is read by the
        driver; it is as long as the table has partition folders.
        """
        depth = len(partition_by)
        current = {}
        for folder in self._current_folders(name) or []:
            current |= self._partitions(name, folder, depth)
        current |= self._partitions(name, self._write_folder(df, name, partition_by), depth)
        if current:
            self._publish(name, sorted(current.values()))


# Version of the stored layout; tables and stream checkpoints of another layout live apart.
STORE_LAYOUT = "layout-4"


def data_store(spark: SparkSession, data_dir: str) -> Store:
    """The store that holds the mart built from the raw tables in `data_dir`."""
    clean = data_dir.rstrip("/")
    tag = clean.rsplit("/", 1)[-1] + "-" + hashlib.sha1(clean.encode()).hexdigest()[:8]
    return Store(spark, f"{shared_dir(spark)}/tarmac-mart/{STORE_LAYOUT}/{tag}")
