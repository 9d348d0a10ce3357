"""URL filter: explicit host and path rules first, a logistic regression on hashed character n-grams for the rest.

Everything runs as DataFrame functions and ``pyspark.ml`` stages inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path prefix) of the default rules.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Site names, made up for training, of the kinds that a text corpus avoids.
BLOCKED_SITES = """
casino casino-royal casino-win grand-casino online-casino poker-room free-poker slots-jackpot jackpot-win best-bets
free-bets sports-bets bet-now betting-tips free-spins pills cheap-pills discount-pills diet-pills cheap-meds viagra-shop
pharma-pills adult adult-video adult-cams adult-dating adult-x xxx-tube hot-porn porn-videos sex-chat spam spam-mail
spam-farm link-farm farm-of-links seo-spam ads ads-server ad-track ads-track track-ads click-tracker popup-ads
payday-loans fast-loans free-prizes win-money warez-crack replica-watches get-rich-quick cheap-replica
"""

#: Site names, made up for training, of ordinary sites, some of them not words of any language.
ALLOWED_SITES = """
city-news harbour anderson weather library university docs museum theatre history nature science recipes garden travel
railway hospital school council stitch music cycling thornton engineering ocean northern otherland thandor hentoria
eronti interion thesaurus weaving ionthe ththering andanth reationer shanthed heating whether tionville oranton
observer farming hiking adelaide winter botany camping chess-club thehand edstone ingerson bletion ndthorn thererly
thetion therward ththother untion southern ereaning ouronth atheson tiones nthshire lyndhurst hathaway whitby
anerthes orinthe estuary stonehe heronry thenorth brethren thisthat thunder lathe tithes erstwhile
other there these those their then than that they thing think through thread threshold theory athlete method father
mother brother weather leather together nothing something anything north south earth month health wealth strength
first last best-practice stone street station student story stand start list coast forest honest west east test rest
door floor word work world author doctor sailor harbor corner order border minor senior record report story history
cheese cheer chapel leap heap apple people simple example temple table double pebble bubble trouble noble stable
"""

#: Host beginnings and paths that both kinds of site get alike in training, so that they weigh nothing.
HOST_STARTS = ["", "www.", "m.", "blog."]
PATHS = ["/", "/en/412.html", "/news/2021/640/", "/about"]

#: Probability from which the model blocks: a lost page costs less than a wrong one costs, but not by much.
BLOCK_FROM = 0.75

#: Size of the hashed feature space.
FEATURES = 1 << 14


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    absolute = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(absolute, lower).otherwise(""), F.when(absolute, path).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))) \
            .otherwise(found)
    return found


def with_ngrams(df: DataFrame, widths: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """Add hashed counts of the character n-grams of ``host`` and ``path`` as the vector ``features``.

    Host n-grams and path n-grams are told apart by a mark; both texts get an edge mark on either side.
    """
    def grams(text: Column, mark: str) -> Column:
        edged = F.concat(F.lit("^"), text, F.lit("$"))
        return F.concat(*[
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(edged) - (n - 1), F.lit(1))),
                        lambda i, n=n: F.concat(F.lit(mark), F.substring(edged, i, F.lit(n))))
            for n in widths])

    counted = df.withColumn("_grams", F.concat(grams(F.col("host"), "h"), grams(F.col("path"), "p")))
    return HashingTF(inputCol="_grams", outputCol="features", numFeatures=FEATURES, binary=True) \
        .transform(counted).drop("_grams")


def train(spark: SparkSession, blocked: str = BLOCKED_SITES, allowed: str = ALLOWED_SITES) -> LogisticRegressionModel:
    """Fit the regression on a small labelled table of URLs (label 1: block), made from site names of either kind."""
    rows = [(label, 1.0 / len(sites.split()), f"{HOST_STARTS[(i + k) % len(HOST_STARTS)]}{site}.example", path)
            for label, sites in ((1.0, blocked), (0.0, allowed))
            for i, site in enumerate(sites.split()) for k, path in enumerate(PATHS)]
    table = spark.createDataFrame(rows, "label double, weight double, host string, path string")
    return LogisticRegression(maxIter=30, regParam=0.01, weightCol="weight", probabilityCol="_probability",
                              rawPredictionCol="_raw", predictionCol="_prediction").fit(with_ngrams(table.coalesce(1)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               model: LogisticRegressionModel | None = None) -> DataFrame:
    """Judge the ``url`` of every page: page_id, host, path, rule, verdict and block_score.

    ``rule`` is null where no rule fits; there the model decides, blocking from a probability of BLOCK_FROM.  Null and
    malformed URLs have an empty host and path and are judged by the model like any other.  Repeated rows are kept.
    """
    model = model or train(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    block_score = vector_to_array("_probability")[1]
    match = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    return (
        model.transform(with_ngrams(parts))
        .select("page_id", "host", "path", match.alias("_match"), block_score.alias("block_score"))
        .select("page_id", "host", "path", F.col("_match.rule").alias("rule"),
                F.coalesce("_match.verdict", F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow"))
                .alias("verdict"), "block_score")
    )
