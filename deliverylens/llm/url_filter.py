"""URL filter: host rules first, then a character language-model ratio.

Rules settle the hosts they name. For all other URLs two smoothed
variable-order Markov models decide, one trained on the URLs that the rules
allow and one on those they block. A URL's score is the difference of its two
log-likelihoods per character; the threshold is the score that separates the
labelled URLs best that neither model was trained on.

The models know 31 characters (letters, one digit, dot, slash, hyphen, any
other) in contexts of up to ``order`` characters, so their joint table has
31^(order + 1) numbers however many URLs there are. It enters the plan as a
constant, and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KNOWN = LOWER + "0./-"
SYMBOLS = len(KNOWN) + 1  # 0 stands for any other character and for the start
SCORE_STEP = 0.01


@dataclass(frozen=True)
class Rule:
    """Holds for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty without a scheme."""
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    return pages.withColumn("host", F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(rest, parts, 2))


def longest_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    name = F.coalesce(*[F.when(r.fits(), r.host + r.path) for r in ordered], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(r.fits(), r.verdict) for r in ordered], F.lit(None).cast("string"))
    return name, verdict


def _grams(order: int) -> Column:
    """Number of each character of the whole URL together with the ``order`` characters before it."""
    text = F.translate(F.translate(F.coalesce("url", F.lit("")), UPPER, LOWER), "123456789", "0" * 9)
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(KNOWN), c))

    def gram(codes: Column, at: Column) -> Column:
        return sum((F.coalesce(F.get(codes, at - back), F.lit(0)) * SYMBOLS ** back for back in range(1, order + 1)), F.get(codes, at))

    # the array of one holds the codes, so that they are computed once a URL
    return F.transform(F.array(codes), lambda codes: F.transform(codes, lambda _, at: gram(codes, at)))[0]


def log_ratios(labelled: DataFrame, order: int) -> DataFrame:
    """(gram, ratio): log of the allowed model's probability over the blocked one's, for every possible gram.

    Each context length is smoothed by the next shorter one, weighted by how
    many different characters were seen to follow (Witten-Bell).
    """
    spark = labelled.sparkSession
    seen = labelled.select("verdict", F.explode("grams").alias("gram")).groupBy("gram").agg(
        *[F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")])
    model = spark.range(1).select(F.lit(0).cast("long").alias("gram"), *[
        F.lit(1 / SYMBOLS).alias(f"p_{v}") for v in ("allow", "block")])
    for length in range(order + 1):
        width = SYMBOLS ** (length + 1)
        counts = seen.groupBy((F.col("gram") % width).alias("gram")).agg(F.sum("allow").alias("allow"),
                                                                         F.sum("block").alias("block"))
        context = F.floor(F.col("gram") / SYMBOLS).alias("context")
        totals = counts.groupBy(context).agg(*[f for v in ("allow", "block") for f in (
            F.sum(v).alias(f"n_{v}"), F.count_if(F.col(v) > 0).alias(f"kinds_{v}"))])
        shorter = model.withColumnRenamed("gram", "tail") if length else model.select("p_allow", "p_block")
        every = spark.range(width).select(F.col("id").alias("gram"), F.floor(F.col("id") / SYMBOLS).alias("context"),
                                          (F.col("id") % (width // SYMBOLS)).alias("tail"))
        joined = every.join(shorter, "tail") if length else every.withColumns(
            {f"p_{v}": F.lit(1 / SYMBOLS) for v in ("allow", "block")})
        joined = joined.join(counts, "gram", "left").join(totals, "context", "left").na.fill(0)
        smooth = lambda v: F.when(F.col(f"n_{v}") == 0, F.col(f"p_{v}")).otherwise(
            (F.col(v) + F.col(f"kinds_{v}") * F.col(f"p_{v}")) / (F.col(f"n_{v}") + F.col(f"kinds_{v}")))
        model = joined.select("gram", *[smooth(v).alias(f"p_{v}") for v in ("allow", "block")])
    return model.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def _score(ratios: list[float]) -> Column:
    """Mean log ratio per character; 0 for an empty text."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    total = F.transform(F.array(table), lambda t: F.aggregate(
        "grams", F.lit(0.0), lambda so_far, gram: so_far + F.get(t, gram)))[0]
    return total / F.greatest(F.size("grams"), F.lit(1))


def best_threshold(scored: DataFrame) -> float:
    """The score with the smallest mean share of labelled URLs on the wrong side; 0 without labels of both kinds."""
    bins = scored.groupBy(F.round(F.col("score") / SCORE_STEP).cast("long").alias("bin")).pivot(
        "verdict", ["allow", "block"]).count().na.fill(0).orderBy("bin").collect()  # a few thousand bins at most
    allow, block = sum(b.allow for b in bins), sum(b.block for b in bins)
    if not allow or not block:
        return 0.0
    wrong, best = block / block, (1.0, 0.0)
    for b in bins:
        wrong += b.allow / allow - b.block / block
        best = min(best, (wrong, (b.bin + 0.5) * SCORE_STEP))
    return best[1]


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, order: int = 2) -> DataFrame:
    """Judge every URL: page_id, host, path, rule, score and verdict (allow or block).

    The score covers the whole URL with its query and fragment. A URL without a
    scheme has an empty host and path and is scored like others; an empty or
    null one has a score of 0. Repeated rows are judged alike; extra columns are ignored; an
    empty input gives no rows. Without URLs that the rules allow and block the
    models have nothing to tell apart, and what no rule settles is allowed.
    """
    rule, verdict = longest_rule(rules)
    parts = with_url_parts(pages.select("page_id", "url")).withColumns({"rule": rule, "verdict": verdict, "grams": _grams(order)})
    labelled = parts.where("verdict is not null and size(grams) > 0")
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    ratios = [r.ratio for r in log_ratios(labelled.where(~held_out), order).orderBy("gram").collect()]
    threshold = best_threshold(labelled.where(held_out).select("verdict", _score(ratios).alias("score")))
    scored = parts.withColumn("score", _score(ratios))
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce(
        "verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, folder, "pages"))
