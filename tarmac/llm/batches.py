"""Shared helpers: Arrow passes that add columns to every row, batches in smaller parts, the split of documents by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def id_remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % modulus, F.lit(-1).cast("long"))


def add_columns(df: DataFrame, text_column: str, added: StructType, compute: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None) -> DataFrame:
    """Append the columns ``compute`` makes from each batch of ``text_column``.

    The columns named in ``keep`` (all by default) stay; one that has the name of an added column is replaced.
    """
    names = set(added.fieldNames())
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    columns = [F.col(f"`{c}`") for c in kept]
    if text_column in kept:  # texts go to Python once
        place = kept.index(text_column)
    else:
        place = len(kept)
        columns.append(F.col(f"`{text_column}`").alias("_text_in"))
    source = df.select(*columns)
    schema = StructType([source.schema[c] for c in kept] + list(added.fields))
    out_names = [*kept, *added.fieldNames()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(columns + compute(batch.column(place)), names=out_names)

    return source.mapInArrow(run, schema)


def text_slices(texts: pa.Array, most_bytes: int, most_texts: int = 1 << 16) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts that have up to ``most_bytes`` together, and the place of the first; a longer text comes alone."""
    ends = np.cumsum(np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + most_bytes, side="right")), first + 1)
        last = min(last, first + most_texts)
        yield first, texts[first:last]
        first = last
