"""Reading the mart's raw tables.

Each table is one Parquet file or directory `<data_dir>/<name>.parquet`, read
with its declared schema so Catalyst can prune columns and push filters into
the scan without a schema-inference pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructField, StructType

from tarmac.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table `name` from `data_dir` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def _holds_larger_numbers(found: DataType, declared: DataType) -> bool:
    if isinstance(declared, DecimalType):
        return isinstance(found, DecimalType) and found.precision - found.scale > declared.precision - declared.scale
    return isinstance(found, LongType) and isinstance(declared, IntegerType)


def read_with_wide_numbers(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as declared, but numbers whose files allow larger values than declared as the files have them.

    A load can then report values that do not fit, where the declared schema would stop it.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    fields = [StructField(f.name, found[f.name]) if _holds_larger_numbers(found.get(f.name), f.dataType) else f
              for f in SCHEMAS[name].fields]
    return spark.read.schema(StructType(fields)).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table `name` as a file stream with its declared schema.

    A table stored as a directory of Parquet files is streamed directly, new
    files becoming new micro-batches.  A table stored as one file is streamed
    from its folder with a file-name filter, since the stream source lists
    folders.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
