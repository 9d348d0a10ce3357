"""What a load adds to the rows it stores: defaults of omitted columns, and a stamp of who loaded them and when."""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.schemas import COLUMN_DEFAULTS, SCHEMAS, STAMP_COLUMNS


class Stamp(NamedTuple):
    """One per run, so that all rows of a run carry the same values."""

    loaded_by: str
    loaded_at: datetime.datetime

    @classmethod
    def now(cls, spark: SparkSession) -> Stamp:
        return cls(spark.sparkContext.sparkUser(), datetime.datetime.now().replace(microsecond=0))


def stored_schema(table: str) -> StructType:
    """Schema of a stored table that loads add rows to; rows from before any load have no stamp."""
    return StructType(SCHEMAS[table].fields + STAMP_COLUMNS.fields)


def completed(rows: DataFrame, table: str, stamp: Stamp) -> DataFrame:
    """`rows` with all columns of stored `table`.

    Columns that `rows` lacks get their default or NULL; a NULL in a column that it has stays NULL.
    """
    omitted = COLUMN_DEFAULTS.get(table, {}) | stamp._asdict()
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(omitted.get(f.name))).cast(f.dataType).alias(f.name)
        for f in stored_schema(table)])
