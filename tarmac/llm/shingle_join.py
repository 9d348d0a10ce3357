"""Exact Jaccard self-join of documents on word shingles, with prefix filters under several global token orders.

Two sets of n and m tokens can only reach a similarity t if they share one of the first n - ceil(t n) + 1 and
m - ceil(t m) + 1 tokens, whatever order all tokens are put in.  Orders that put rare tokens first rule out nearly
everything: a token that no other text has fills a place in the prefix and can't be shared.  The join therefore

1. gives equal sets one representative,
2. drops texts that share too few of their first shingles in the order of their hashes, so that most texts send only a
   quarter of their shingles anywhere,
3. counts in how many of the other documents each shingle occurs, and finds each text's shingles that other texts have,
4. drops every text whose own shingles alone fill its prefix,
5. deals the rest into families that hang together by shared prefix tokens, under one order after the other,
6. compares texts within a family and returns the components of the links.

Shingle hashes travel packed in arrays, one row per run of documents and hash range, so the work of a task is bounded by
the size of a run or a range and not by how often a shingle occurs.  What is known of a range is read once, ahead of all
questions about it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tarmac.llm.batches import add_columns, text_slices
from tarmac.llm.components import connected_components
from tarmac.llm.id_joins import with_ids
from tarmac.llm.shingles import shingle_hashes
from tarmac.sources.store import ensure_checkpoint_dir

#: Similarity in percent from which two documents link.
PERCENT = 80
WIDTH = 5
#: Shingles in one hash range, about.
RANGE_SHINGLES = 1 << 19
#: Bits that number the ranges at least: with the 32 of a key they tell the shingles of any two documents apart.
LEAST_BITS = 10
#: Bytes of text whose shingles are hashed and looked up together, and documents among them at most, for their numbers to
#: take two bytes.
RUN_BYTES, OWNERS = 8 << 20, 1 << 16
#: Packed rows that are unpacked at once.
UNPACKED = 256
#: Documents compared in one task at most; larger families are compared block by block.
BLOCK = 2000
#: Token orders, rare ones first: whether frequencies count exactly or by powers of two, and an odd factor that mixes tokens
#: of the same rank.
ORDERS = ((True, 1), (False, 0x9E3779B97F4A7C15))


def _need(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens that a set of n must share with any set it links with."""
    return -(-percent * n // 100)


def _first(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Length of the start of a set of n ordered tokens that holds at least a tenth of those it shares with a linked set."""
    need = _need(n, percent)
    return n - need + np.maximum(need // 10, np.minimum(n, 1))


def _need_in_first(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens that the start of a set of n must share with the start of any set it links with.

    Both starts hold a tenth of what their own set needs, and a linked set has at least as many tokens as this one needs.
    """
    return np.maximum(_need(_need(n, percent), percent) // 10, 1)


def _sets(texts: pa.Array, width: int, percent: int, starts: bool) -> list[np.ndarray]:
    """Sorted shingle hashes of each text, or only the start of each set."""
    return [s[:_first(len(s), percent)].copy() if starts else s for s in shingle_hashes(texts, width)]


def profiles(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles and a digest of the shingle set (null for an empty set) of every row."""
    added = StructType([StructField("n_shingles", LongType()), StructField("digest", BinaryType())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                 for s in shingle_hashes(texts, width)]
        return [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())]

    return add_columns(documents, "text", added, compute, keep=["doc_id"])


def _ranges(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted hashes that share their first ``bits``."""
    if not len(hashes):
        return
    tops = hashes >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1]]))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(tops)], strict=True):
        yield int(tops[a]), slice(a, b)


def _keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits behind the range's, which name a shingle within its range."""
    return (hashes >> np.uint64(32 - bits)).astype(np.uint32)


def _shared_keys(documents: DataFrame, bits: int, width: int, percent: int, starts: bool) -> DataFrame:
    """Keys that occur in more than one document, with the number of documents: range, keys, counts (packed)."""
    names = ["range", "keys", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in (part for batch in batches for part in text_slices(batch.column(0), RUN_BYTES)):
            hashes = np.concatenate([np.empty(0, np.uint64), *_sets(texts, width, percent, starts)])
            hashes.sort()
            rows = [(top, *np.unique(_keys(hashes[part], bits), return_counts=True)) for top, part in _ranges(hashes, bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
                 pa.array([r[2].astype(np.uint32).tobytes() for r in rows], pa.binary())], names=names)

    def total(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=np.uint32) for c in ("keys", "counts"))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sums = np.add.reduceat(counts, starts)
        more = sums > 1
        return pa.table({"range": table["range"][:1], "keys": [keys[starts][more].tobytes()],
                         "counts": [sums[more].astype(np.uint32).tobytes()]})

    schema = "range long, keys binary, counts binary"
    return documents.select("text").mapInArrow(count, schema).groupBy("range").applyInArrow(total, schema)


def _shared_tokens(documents: DataFrame, bits: int, width: int, percent: int, starts: bool = False) -> DataFrame:
    """Each document's shingles that occur in other documents, if they are enough for a link.

    Columns doc_id, n, tokens, counts (packed; in how many documents each occurs).  Runs of documents send their
    shingles to the hash ranges and gather what the ranges know of them.  With ``starts`` only the starts of the sets are
    compared; tokens and counts are then empty.
    """
    needed = _need_in_first if starts else _need

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        runs = ((batch.column(0)[first:first + len(texts)], texts)
                for batch in batches for first, texts in text_slices(batch.column(1), RUN_BYTES, OWNERS))
        for number, (doc_ids, texts) in enumerate(runs):
            sets = list(shingle_hashes(texts, width))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            if starts:
                sets = [s[:_first(len(s), percent)] for s in sets]
            hashes = np.concatenate([np.empty(0, np.uint64), *sets])
            order = np.argsort(hashes, kind="stable")
            owners = np.repeat(np.arange(len(sizes), dtype=np.uint16), [len(s) for s in sets])[order]
            del sets
            hashes = hashes[order]
            ids = doc_ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            valid = np.asarray(doc_ids.is_valid())
            unit = f"{place}-{number}"
            # The first row tells whose shingles the others are; its range number is its own, below all others.
            rows = [(-1 - place * 1_000_003 - number, ids.tobytes(), np.where(valid, sizes, 0).tobytes())]
            rows += [(top, _keys(hashes[part], bits).tobytes(), owners[part].tobytes()) for top, part in _ranges(hashes, bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([unit] * len(rows)), pa.array([r[0] for r in rows], pa.int64()),
                 *[pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2)]], names=["unit", "range", "own", "owners"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_range, keys, counts = None, np.empty(0, np.uint32), np.empty(0, np.uint32)
        for rows in (batch.slice(i, UNPACKED) for batch in batches for i in range(0, batch.num_rows, UNPACKED)):
            out: dict[str, list] = {"unit": [], "range": [], "tokens": [], "owners": [], "counts": []}
            for row in rows.to_pylist():
                tokens, owners, found = row["own"], row["owners"], b""
                if not row["unit"]:  # what is known of a range comes before the questions
                    known_range, keys, counts = row["range"], *(np.frombuffer(part, dtype=np.uint32) for part in (tokens, owners))
                    continue
                if row["range"] >= 0:
                    if row["range"] != known_range or not len(keys):
                        continue
                    own = np.frombuffer(tokens, dtype=np.uint32)
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    known = keys[at] == own
                    tokens, found = (b"", b"") if starts else (own[known].tobytes(), counts[at[known]].tobytes())
                    owners = np.frombuffer(owners, dtype=np.uint16)[known].tobytes()
                for name, value in zip(out, (row["unit"], row["range"], tokens, owners, found), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=answered)

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["range"] < 0)
        rows = [r for r in rows if r["range"] >= 0]
        ids, sizes = np.frombuffer(head["tokens"], dtype=np.int64), np.frombuffer(head["owners"], dtype=np.int64)
        owners = np.frombuffer(b"".join(r["owners"] for r in rows), dtype=np.uint16)
        enough = (np.bincount(owners, minlength=len(ids)) >= needed(sizes, percent)) & (sizes > 0)
        docs = np.flatnonzero(enough)
        if starts:
            nothing = pa.array([b""] * len(docs), pa.binary())
            return pa.table({"doc_id": pa.array(ids[docs]), "n": pa.array(sizes[docs]), "tokens": nothing, "counts": nothing})
        parts = {c: np.frombuffer(b"".join(r[c] for r in rows), dtype=kind)
                 for c, kind in (("tokens", np.uint32), ("counts", np.uint32))}
        ranges = np.repeat(np.array([r["range"] for r in rows], dtype=np.uint64), [len(r["owners"]) // 2 for r in rows])
        parts["tokens"] = parts["tokens"] | ranges << np.uint64(32)
        keep = enough[owners]
        owners, tokens, counts = owners[keep], parts["tokens"][keep], parts["counts"][keep]
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(ids) + 1))
        pack = lambda values: [values[order[bounds[i]:bounds[i + 1]]].tobytes() for i in docs]
        return pa.table({"doc_id": pa.array(ids[docs]), "n": pa.array(sizes[docs]),
                         "tokens": pa.array(pack(tokens), pa.binary()), "counts": pa.array(pack(counts), pa.binary())})

    answered = pa.schema([("unit", pa.string()), ("range", pa.int64()), ("tokens", pa.binary()), ("owners", pa.binary()),
                          ("counts", pa.binary())])
    asked = documents.select("doc_id", "text").mapInArrow(ask, "unit string, range long, own binary, owners binary")
    known = _shared_keys(documents, bits, width, percent, starts).select(
        F.lit("").alias("unit"), "range", F.col("keys").alias("own"), F.col("counts").alias("owners"))
    return (
        known.unionByName(asked).repartition("range").sortWithinPartitions("range", "unit")
        .mapInArrow(answer, "unit string, range long, tokens binary, owners binary, counts binary")
        .groupBy("unit").applyInArrow(gather, "doc_id long, n long, tokens binary, counts binary")
    )


def _candidates(shared: DataFrame) -> DataFrame:
    """Representatives that may link: doc_id, n, own (shingles no other set has), tokens and counts of the others."""
    own = F.col("n") - F.expr("octet_length(tokens) div 8")  # tokens take eight bytes each
    return shared.select("doc_id", "n", own.alias("own"), "tokens", "counts")


def _families(candidates: DataFrame, percent: int) -> DataFrame:
    """Add the column family: linked documents are in the same one, as they share prefix tokens under every order."""
    def prefixes(exact: bool, factor: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                chosen = []
                for row in rows:
                    tokens, counts = (np.frombuffer(row[c], dtype=k) for c, k in (("tokens", np.uint64), ("counts", np.uint32)))
                    length = row["n"] - _need(row["n"], percent) + 1 - row["own"]
                    ranks = counts if exact else np.log2(counts).astype(np.int64)
                    chosen.append(tokens[np.lexsort((tokens * np.uint64(factor), ranks))[:length]].view(np.int64))
                sizes = [len(c) for c in chosen]
                columns = [np.repeat(np.array([r[c] for r in rows], dtype=np.int64), sizes) for c in ("family", "doc_id", "own")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*columns, np.concatenate([np.empty(0, np.int64), *chosen]))],
                    names=["family", "doc_id", "own", "token"])
        return run

    result = candidates.withColumn("family", F.lit(0).cast("long"))
    for order in ORDERS:
        index = result.mapInArrow(prefixes(*order), "family long, doc_id long, own long, token long")
        # The document with the fewest shingles of its own stands for all that share a token with it.
        leaders = index.groupBy("family", "token").agg(F.min(F.struct("own", "doc_id")).alias("lead"), F.count("*").alias("size"))
        edges = index.join(leaders.filter("size > 1"), ["family", "token"]).select(
            F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b"))
        found = connected_components(edges)
        result = result.drop("family").join(found.select(F.col("node").alias("doc_id"), F.col("component").alias("family")),
                                            "doc_id").checkpoint()
    return result


def _compare(percent: int):
    """Links between a group's queries and all its documents, as a forest that connects what they connect."""
    def run(table: pa.Table) -> pa.Table:
        ids, sizes, asks = (np.asarray(table[c]) for c in ("doc_id", "n", "query"))
        packed = table["tokens"].to_pylist()
        lengths = np.array([len(p) // 8 for p in packed])
        _, tokens = np.unique(np.frombuffer(b"".join(packed), dtype=np.uint64), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        root, pairs = np.arange(len(ids)), []
        for q in np.flatnonzero(asks):
            mark = np.zeros(int(tokens.max()) + 1, dtype=np.int64)
            mark[tokens[starts[q]:starts[q + 1]]] = 1
            common = np.add.reduceat(mark[tokens], starts[:-1])
            linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[q] - common))
            for other in np.unique(root[linked]):
                if other != root[q]:
                    pairs.append((ids[q], ids[linked[root[linked] == other][0]]))
                    root[root == other] = root[q]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})
    return run


def _links(families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked documents of each family.

    Each family's leader is compared with all its documents.  Those it links with are connected already, so only the
    others are compared with all again, in blocks.
    """
    ensure_checkpoint_dir(families.sparkSession)
    heads = families.groupBy("family").agg(F.min(F.struct("own", "doc_id")).alias("lead"), F.count("*").alias("size"))
    placed = families.join(heads, "family").withColumns({
        "blocks": F.ceil(F.col("size") / BLOCK).cast("int"), "leads": F.col("doc_id") == F.col("lead.doc_id"),
    }).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")) \
        .select("family", "blocks", "block", "leads", "doc_id", "n", "tokens")

    def compared(queries: DataFrame) -> DataFrame:
        """Compare each query with every block of its family."""
        parts = queries.select("family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                               F.col("block").alias("part"), "doc_id", "n", "tokens", F.lit(True).alias("query"))
        asked = parts.select("family", "block", "part").distinct()
        rest = placed.join(asked, ["family", "block"]).join(
            parts.select("family", "block", "part", "doc_id"), ["family", "block", "part", "doc_id"], "left_anti") \
            .select("family", "block", "part", "doc_id", "n", "tokens", F.lit(False).alias("query"))
        return parts.unionByName(rest).groupBy("family", "block", "part").applyInArrow(_compare(percent), "a long, b long")

    first = compared(placed.filter("leads")).checkpoint()
    done = first.select(F.col("b").alias("doc_id")).union(first.select("a")).distinct()
    return first.union(compared(placed.filter("not leads").join(done, "doc_id", "left_anti"))).checkpoint()


def similar_groups(documents: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """Group documents by links of similar shingle sets: doc_id, n_shingles, component_id, one row per input row.

    Two documents link when ``100 * common >= percent * all`` over their distinct word shingles.  component_id is the
    smallest doc_id that links reach.  A document without words links with nothing; one without an id takes part in no
    link and has no component.  Rows that repeat a doc_id count as copies of one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    members = profiles(documents, width).checkpoint()
    known = members.filter("digest is not null and doc_id is not null")
    sets = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(LEAST_BITS, (total // RANGE_SHINGLES).bit_length())
    # Copies of a text pass the first comparison together; only one of them goes on.
    likely = _shared_tokens(documents, bits, width, percent, starts=True).select("doc_id").join(
        sets.select("doc_id"), "doc_id", "left_semi").checkpoint()
    texts = with_ids(documents.select("doc_id", "text"), likely).dropDuplicates(["doc_id"])
    candidates = _candidates(_shared_tokens(texts, bits, width, percent)).checkpoint()
    groups = connected_components(_links(_families(candidates, percent), percent))
    classes = sets.select("digest", F.col("doc_id").alias("first_id")).join(
        groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    return members.join(classes, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
