"""Deletion of line runs that occurred earlier, by a suffix array over line ids.

Documents become sequences of line ids. Prefix doubling ranks the suffixes of
all sequences: in each round the suffixes that share 2^k lines with another one
are sorted by the pair of ranks at their start and 2^k lines later, and the
place of the pair in that order is the rank for twice as many lines. Suffixes
that share no more lines with any other leave the rounds.

A repeated run counts from ``min_words`` words. The suffixes that share that
many words lie side by side in the suffix array, and their longest common prefix
spans the run: such an interval is found by the two ranks that cover the run's
lines. In each interval the first occurrence stays and the later ones are
deleted. A line is thus deleted exactly if it lies in a run of at least
``min_words`` words whose first occurrence, in order of document id and line,
ends before the run starts. Runs that overlap their own first occurrence, as in
a text of two alternating lines, stay, so the first occurrence stays whole.

All steps are joins and partial aggregates on suffixes of repeated lines; text
is read once for the line ids and once for the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.sources.tables import materialise, read_table

OWNER = ["owner", "text_key"]
NO_ID = -(1 << 63)
WORD = r"[^\x20\x09-\x0D]+"


def _filled(text: Column) -> Column:
    """Numbers of the lines that hold a word."""
    return F.filter(F.transform(F.split(text, "\n", -1), lambda line, n: F.when(line.rlike(WORD), n)),
                    lambda n: n.isNotNull())


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once a row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def line_sequences(docs: DataFrame) -> DataFrame:
    """(owner, text_key, at, line, words): the filled lines of each document, numbered from 0."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        F.when(x.rlike(WORD), F.xxhash64(x)).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"))),
        lambda x: x.line.isNotNull())
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"),
                       F.xxhash64("text").alias("text_key"), F.posexplode(lines).alias("at", "x")).select(
        *OWNER, "at", "x.line", "x.words")


def _at_later_line(ranks: DataFrame, lines: int | Column) -> DataFrame:
    """Ranks keyed by the position that many lines before them."""
    return ranks.select(*OWNER, (F.col("at") - lines).alias("at"), F.col("rank").alias("next"))


def double(ranks: DataFrame, lines: int) -> DataFrame:
    """From ranks over ``lines`` lines to ranks over twice as many, for suffixes that still share them."""
    pairs = ranks.join(_at_later_line(ranks, lines), [*OWNER, "at"])
    order = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").orderBy("rank", "next")
    order = order.select("rank", "next", F.monotonically_increasing_id().alias("new"))
    return pairs.join(order, ["rank", "next"]).select(*OWNER, "at", F.col("new").alias("rank"))


def _shortest_runs(suffixes: DataFrame, min_words: int) -> DataFrame:
    """(owner, text_key, at, lines): the shortest runs of enough words from each line on, and up to each line."""
    document = Window.partitionBy(*OWNER).orderBy("at")
    stretch = Window.partitionBy(*OWNER, "stretch").orderBy("at")
    enough = lambda words: F.aggregate(
        words, F.struct(F.lit(0).alias("lines"), F.lit(0).cast("long").alias("words")),
        lambda so_far, w: F.when(so_far.words >= min_words, so_far).otherwise(
            F.struct((so_far.lines + 1).alias("lines"), (so_far.words + w).alias("words"))))
    placed = suffixes.withColumn("stretch", F.col("at") - F.row_number().over(document))
    ahead = F.collect_list("words").over(stretch.rowsBetween(0, min_words - 1))
    behind = F.reverse(F.collect_list("words").over(stretch.rowsBetween(1 - min_words, 0)))
    both = placed.select(*OWNER, "at", enough(ahead).alias("on"), enough(behind).alias("back"))
    runs = both.select(*OWNER, F.explode(F.array(
        F.struct("at", F.col("on.lines").alias("lines"), F.col("on.words").alias("words")),
        F.struct((F.col("at") - F.col("back.lines") + 1).alias("at"), F.col("back.lines").alias("lines"),
                 F.col("back.words").alias("words")))).alias("run"))
    return runs.where(F.col("run.words") >= min_words).select(*OWNER, "run.at", "run.lines").distinct()


def later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """(owner, text_key, at, lines): runs of at least ``min_words`` words that start after their first occurrence ends."""
    repeated = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    suffixes, _ = materialise(lines.join(repeated, "line").select(*OWNER, "at", F.col("line").alias("rank"), "words"),
                              "line-suffixes")
    ranks = suffixes.drop("words")
    levels = [ranks.withColumn("level", F.lit(0))]
    for level in range(1, min_words.bit_length()):
        ranks, _ = materialise(double(ranks, 1 << level - 1), "line-ranks")
        levels.append(ranks.withColumn("level", F.lit(level)))
    table = levels[0]
    for further in levels[1:]:
        table = table.unionAll(further)
    runs = _shortest_runs(suffixes, min_words).withColumn("level", F.floor(F.log2("lines") + 1e-9).cast("int"))
    runs = runs.join(table.withColumnRenamed("rank", "head"), [*OWNER, "at", "level"])
    runs = runs.withColumn("tail_at", (F.col("at") + F.col("lines") - F.pow(F.lit(2), "level")).cast("int"))
    named = runs.join(table.select(*OWNER, F.col("at").alias("tail_at"), "level", F.col("rank").alias("tail")),
                      [*OWNER, "tail_at", "level"])
    place = F.struct(*OWNER, "at")
    first = named.groupBy("lines", "head", "tail").agg(F.min(place).alias("first"))
    ended = F.struct(*[F.col(f"first.{c}") for c in OWNER], (F.col("first.at") + F.col("lines") - 1).alias("at"))
    return named.join(first, ["lines", "head", "tail"]).where(place > ended).select(*OWNER, "at", "lines")


def delete_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """All documents without the line runs that occurred earlier.

    Returns the columns of ``docs`` with the new ``text`` and ``deleted_lines``
    in place of any column of that name. Earlier means a smaller doc_id, then
    an earlier line; rows without a doc_id come before all others, and texts
    that share a doc_id are ordered by their hash. Rows that repeat both id and
    text count as one document and get the same result. Null and blank texts
    stay as they are. Words are separated by ASCII white space; lines without a
    word stay and do not interrupt a run. An empty input gives no rows.
    """
    lines, _ = materialise(line_sequences(docs).distinct(), "line-sequences")
    runs = later_copies(lines, min_words).groupBy(*OWNER).agg(F.collect_list(
        F.sequence("at", F.col("at") + F.col("lines") - 1)).alias("runs"))
    longest = max(docs.columns, key=len)  # names beyond it clash with no column of the documents
    owner, text_key, gone = (f"{longest}_{name}" for name in ("owner", "text_key", "deleted"))
    deleted = runs.select(F.col("owner").alias(owner), F.col("text_key").alias(text_key),
                          F.array_distinct(F.flatten("runs")).alias(gone))
    joined = docs.join(deleted, (F.coalesce(docs.doc_id.cast("long"), F.lit(NO_ID)) == deleted[owner])
                       & (F.xxhash64(docs.text) == deleted[text_key]), "left")
    dropped = _with(_filled(F.col("text")), lambda filled: F.transform(gone, lambda n: F.element_at(filled, n + 1)))
    rest = _with(F.split("text", "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda n: F.element_at(lines, n + 1)), "\n"))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest)
    return joined.select(*[text.alias(c) if c == "text" else c for c in docs.columns if c != "deleted_lines"],
                         F.coalesce(F.size(gone), F.lit(0)).alias("deleted_lines"))


def run_repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents or lines hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return delete_repeated_runs(docs)
