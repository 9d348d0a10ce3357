"""Mixing sources to target weights by Pareto order sampling.

Every source gets a word target from its weight.  Its documents are taken as many whole times as the target certainly
allows; one further copy of some of them makes up the rest.  Which ones is drawn by Pareto order sampling: a document's
rank is its random odds divided by the odds of its inclusion, and the lowest ranks are taken until their words fill the
target.  Long documents are likelier to be included than short ones, by chances under which a source's expected words equal
its target.  Random numbers come from hashed ids, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import with_positions
from tarmac.sources.store import ensure_checkpoint_dir

#: Weights of the sources in code point order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Words at which a document is half as favoured as the longest ones.
HALF_FAVOURED = 500
#: Rank intervals whose words are summed before any documents are put in order.
INTERVALS = 4096
#: Up to so many sources are sent to every task, so that texts need not move; more are joined by a shuffle.
FEW_SOURCES = 10_000
#: Shuffle partitions that the documents of one source are then spread over.
SPREAD = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def favour(size: Column) -> Column:
    """How much a document of that many words is favoured, from 0 to 1."""
    return size / (size + HALF_FAVOURED)


def inclusion_chance(size: Column, mean_chance: Column, mean_favour: Column) -> Column:
    """A document's chance of one more copy, between 0 and 1.

    Weighted by words, the chances of a source average to ``mean_chance``, as favours do to ``mean_favour``.
    """
    return mean_chance + F.least(mean_chance, 1 - mean_chance) * (favour(size) - mean_favour)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words out to the sources by weight: source, source_size, favour (mean over the words), target.

    A target stops at ``max_copies`` times its source's size; what a full source leaves goes to the others by weight.
    ``sizes`` has source and size; a null source counts as one source, the last in order.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    favoured = F.sum(F.round(favour(F.col("size")) * F.col("size") * 1024).cast("long"))  # whole numbers add up alike in any order
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.try_divide(favoured, F.sum("size") * 1024).alias("favour"))
    place = (F.col("position") - 1) % len(weights) + 1
    sources = with_positions(totals, [F.col("source").asc_nulls_last()]).select(
        "source", "source_size", "favour", F.element_at(F.lit(list(weights)), place.cast("int")).alias("weight")).checkpoint()

    limit = F.lit(float(max_copies)) * F.col("source_size")
    level, full_before = 0.0, -1
    while True:  # every round fills at least one more source, or is the last
        full = F.col("weight") * F.lit(level) >= limit
        state = sources.agg(F.sum("source_size").alias("all"), F.count(F.when(full, 1)).alias("full"),
                            F.sum(F.when(full, limit)).alias("given"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if state["full"] == full_before or not state["open"]:
            break
        full_before = state["full"]
        level = (state["all"] - (state["given"] or 0.0)) / state["open"]
    return sources.select("source", "source_size", "favour", F.least(F.col("weight") * F.lit(level), limit).alias("target"))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, squeezed into 0 to 1; nulls where nothing is left to chance."""
    chance = inclusion_chance(F.col("size"), F.col("chance"), F.col("favour"))
    draw = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    return F.when(F.col("chance") > 0, odds / (1 + odds))


def _with_source(documents: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Join documents with the row of their source in ``sources`` (column of)."""
    same = F.col("source").eqNullSafe(F.col("of"))
    if few:
        return documents.join(F.broadcast(sources), same)
    spread = sources.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(SPREAD)).cast("int")
    return documents.withColumn("_spread", part).join(
        spread, same & (F.col("_spread") == F.col("_part"))).drop("_spread", "_part")


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
        seed: int = 17, few_sources: int = FEW_SOURCES) -> DataFrame:
    """Add size, source_size, target and copies (times the mix takes it, 0 to ``max_copies``) to every document.

    Each source's taken words come within half a document of its target.  Documents without words are drawn like
    others and count for nothing.  Equal rows share their fate.  Input columns of the added names are replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    added = ["size", "source_size", "target", "copies"]
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in added])  # apart from the names used here
    plain = documents.select(kept.alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = plain.select("doc_id", "source", "size").checkpoint()
    per_document = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    targets = source_targets(sizes, weights, max_copies).withColumns({
        "certain": F.when(F.col("source_size") > 0, F.floor(per_document)).otherwise(0).cast("long"),
        "chance": F.when(F.col("source_size") > 0, per_document - F.floor(per_document)).otherwise(0.0),
    }).withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size")) \
        .withColumnRenamed("source", "of").checkpoint()
    few = targets.count() <= few_sources

    ranked = _with_source(sizes, targets.filter("chance > 0"), few) \
        .withColumn("rank", _rank(seed)) \
        .withColumn("interval", F.floor(F.col("rank") * INTERVALS).cast("int"))
    before = Window.partitionBy("of").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        ranked.groupBy("of", "interval", "wanted").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .filter("before < wanted and wanted <= before + words")
        .select(F.col("of").alias("in"), F.col("interval").alias("at"), "before")
    )
    # Only the interval in which a source's target is reached is put in order.
    order = Window.partitionBy("of").orderBy("rank")
    last = (
        ranked.join(crossing, F.col("of").eqNullSafe(F.col("in")) & (F.col("interval") == F.col("at")))
        .groupBy("of", "rank", "before", "wanted").agg(F.sum("size").alias("words"))
        .withColumn("reached", F.col("before") + F.sum("words").over(order))
        .filter("reached - words / 2 <= wanted")
        .groupBy(F.col("of").alias("in")).agg(F.max("rank").alias("last_rank"))
    )
    first = crossing.select("in", (F.col("at") / INTERVALS).alias("from_rank"))
    cuts = (
        targets.join(first, F.col("of").eqNullSafe(F.col("in")), "left").drop("in")
        .join(last, F.col("of").eqNullSafe(F.col("in")), "left").drop("in")
        .select("of", "source_size", "favour", "target", "certain", "chance", "from_rank", "last_rank")
    )
    rank = _rank(seed)
    extra = F.coalesce(rank < F.col("from_rank"), F.lit(False)) | F.coalesce(rank <= F.col("last_rank"), F.lit(False))
    return (
        _with_source(plain, cuts, few)
        .select("row.*", "size", "source_size", "target", (F.col("certain") + extra.cast("long")).alias("copies"))
    )
