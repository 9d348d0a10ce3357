"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected to a few dimensions and put in order along several Hilbert curves, each with its own projection and
shift.  Every curve is cut into windows of neighbouring keys; a query is ranked against its own window and the two beside
it, and what the curves find is merged.  That gives each query a score its true neighbours must reach.  Windows that could
hold a better vector, by their centre and radius, are then searched as well, so clustered vectors need few windows and
vectors without structure still get their nearest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import with_positions
from tarmac.sources.store import ensure_checkpoint_dir

CURVES = 3
#: Dimensions that a curve runs through, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 6, 8
#: Vectors in one window of a curve.
WINDOW = 4096
#: Queries that visit further windows together.
PACK = 2048


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of every row of cell numbers below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and mirrorings of each level of the curve, coarsest first
        lower = level - 1
        for i in range(dims):
            mirrored = (x[i] & level) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(mirrored, lower, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int, spread: float) -> np.ndarray:
    """Keys along one curve: its own random projection, evened out, shifted and cut into cells."""
    random = np.random.default_rng(1000 + curve)
    axes = np.linalg.qr(random.standard_normal((max(vectors.shape[1], CURVE_DIMENSIONS), CURVE_DIMENSIONS)))[0]
    level = 1 / (1 + np.exp(-1.7 * np.clip(vectors @ axes[:vectors.shape[1]] / spread, -20, 20)))
    cells = ((level + random.random(CURVE_DIMENSIONS)) / 2 * (1 << CURVE_BITS)).astype(np.int64)
    return hilbert_keys(np.minimum(cells, (1 << CURVE_BITS) - 1), CURVE_BITS)


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1 if packed else 0)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
             at_least: np.ndarray | None = None) -> pa.Table:
    """Each query's ``k`` best of some vectors, without itself; ties to the smaller id."""
    found: list[tuple[np.ndarray, ...]] = []
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    for start in range(0, len(queries) if len(ids) else 0, 256):  # bounds the score matrix
        scores = queries[start:start + 256] @ vectors.T
        scores[query_ids[start:start + 256, None] == ids] = -np.inf
        lowest = np.partition(scores, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
        if at_least is not None:
            lowest = np.maximum(lowest, at_least[start:start + 256])
        # Equal vectors may differ in the last bits of a fast product: leave room, the final order is settled later.
        rows, columns = np.nonzero((scores >= lowest[:, None] - 1e-12) & np.isfinite(scores))
        best = np.lexsort((ids[columns], -np.round(scores[rows, columns], 12), rows))
        rows, columns = rows[best], columns[best]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, columns = rows[place < k], columns[place < k]
        found.append((query_ids[start + rows], ids[columns], (queries[start + rows] * vectors[columns]).sum(axis=1)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct neighbours of each query, numbered from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (packed doubles) of the rows that take part in a search.

    Null, empty and zero vectors and those with null or non-finite components don't; nor do rows without vec_id and
    vectors of another length than most.
    """
    value = F.col("embedding")
    sound = embeddings.filter("vec_id is not null and size(embedding) > 0").filter(
        F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in values], pa.binary())],
                                             names=["vec_id", "vector"])

    return sound.filter(F.size("embedding") == (usual["n"] if usual else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, "vec_id long, vector binary")


def nearest_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20, window: int = WINDOW) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``; all other rows, other queries included, are candidates.
    Ties go to the smaller vec_id.  Rows that repeat a vec_id count as one vector, the one with the larger score.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vectors = usable_vectors(embeddings).checkpoint()
    names = ["curve", "key", "vec_id", "vector"]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1).to_pylist())
            if len(values):
                for curve in range(CURVES):
                    keys = curve_keys(values, curve, spread)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys), *batch.columns], names=names)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([float((values**2).sum())]), pa.array([values.size])],
                                             names=["total", "size"])

    sums = vectors.mapInArrow(squares, "total double, size long").agg(F.sum("total"), F.sum("size")).first()
    spread = float(np.sqrt((sums[0] or 1.0) / (sums[1] or 1)))
    curves = with_positions(vectors.mapInArrow(keyed, "curve int, key long, vec_id long, vector binary"),
                            ["curve", "key", "vec_id"]).withColumn("window", F.floor((F.col("position") - 1) / window)) \
        .select("curve", "window", "vec_id", "vector")
    asks = F.col("vec_id") % every == 0

    def rerank(table: pa.Table) -> pa.Table:
        query = np.asarray(table["query"])
        values, ids = _matrix(table["vector"].to_pylist()), np.asarray(table["vec_id"])
        return _nearest(values[query], ids[query], values[~query], ids[~query], k)

    visits = curves.filter(asks).select(F.explode(F.array(*[F.col("window") + i for i in (-1, 0, 1)])).alias("window"),
                                        "vec_id", "vector", F.lit(True).alias("query"))
    near = visits.unionByName(curves.select("window", "vec_id", "vector", F.lit(False).alias("query"))) \
        .groupBy("window").applyInArrow(rerank, "query_id long, vec_id long, score double")
    first = _merged(near, k).checkpoint()

    # Windows of the first curve that may still hold something better.
    def summary(table: pa.Table) -> pa.Table:
        packed = table["vector"].to_pylist()
        values = _matrix(packed)
        centre = values.mean(axis=0)
        return pa.table({"window": table["window"][:1], "centre": [centre.tobytes()],
                         "radius": [float(np.linalg.norm(values - centre, axis=1).max())],
                         "ids": [np.asarray(table["vec_id"]).tobytes()], "vectors": [b"".join(packed)]})

    def packed_queries(table: pa.Table) -> pa.Table:
        return pa.table({"pack": table["pack"][:1], "query_ids": [np.asarray(table["vec_id"]).tobytes()],
                         "queries": [b"".join(table["vector"].to_pylist())],
                         "reached": [np.asarray(table["reached"]).tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("query_ids", "ids"))
                queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
                reached, centre = np.frombuffer(row["reached"]), np.frombuffer(row["centre"])
                bound = queries @ centre + np.linalg.norm(queries, axis=1) * row["radius"]
                open_ = bound >= reached - 1e-9
                if open_.any():
                    yield from _nearest(queries[open_], query_ids[open_], np.frombuffer(row["vectors"]).reshape(len(ids), -1),
                                        ids, k, reached[open_]).to_batches()

    base = curves.filter("curve = 0")
    windows = base.groupBy("window").applyInArrow(
        summary, "window long, centre binary, radius double, ids binary, vectors binary")
    # A query with fewer than k neighbours so far takes whatever there is.
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    packs = (
        base.filter(asks).join(reached, F.col("vec_id") == F.col("query_id"), "left")
        .select(F.floor(F.col("window") * window / (PACK * every)).alias("pack"), "vec_id", "vector",
                F.coalesce("reached", F.lit(float("-inf"))).alias("reached"))
        .groupBy("pack").applyInArrow(packed_queries, "pack long, query_ids binary, queries binary, reached binary")
    )
    last = base.agg(F.max("window")).first()[0] or 0
    further = packs.withColumn("window", F.explode(F.sequence(F.lit(0), F.lit(last)).cast("array<bigint>"))) \
        .join(windows, "window").mapInArrow(search, "query_id long, vec_id long, score double")
    return _merged(first.select("query_id", "vec_id", "score").union(further), k).select("query_id", "rank", "vec_id", "score")
