"""Deleted lines against a comparison of all runs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from deliverylens.llm.line_runs import delete_repeated_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_deletion(rows, min_words):
    """Texts without every run of enough words that starts after the end of its first occurrence."""
    docs = {doc: [(n, x) for n, x in enumerate((text or "").split("\n")) if WORD.search(x)] for doc, text in rows}
    places, deleted = {}, {doc: set() for doc in docs}
    for doc in sorted(docs):
        lines = docs[doc]
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += len(WORD.findall(lines[b][1]))
                if words >= min_words:
                    run = tuple(x for _, x in lines[a:b + 1])
                    first, start = places.setdefault(run, (doc, a))
                    if (first, start + b - a) < (doc, a):
                        deleted[doc] |= {n for n, _ in lines[a:b + 1]}
    return {doc: "\n".join(x for n, x in enumerate((text or "").split("\n")) if n not in deleted[doc])
            if text is not None else None for doc, text in rows}


@pytest.mark.parametrize("min_words", [1, 5, 11])
def test_deletion_matches_a_comparison_of_all_runs(spark, min_words):
    rng = random.Random(min_words)
    pool = ["a b c", "d", "e f", "", "g h i j", "k", " ", "l m", "n\to\tp", "        q", "\t", "r  s\r"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(40)]
    rows += [(50, rows[3][1] + "\nnew\n" + rows[7][1]), (51, None), (52, "x " * 30), (53, "x " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in delete_repeated_runs(docs, min_words).collect()}
    assert got == slow_deletion(rows, min_words)


def test_a_run_that_overlaps_itself_keeps_its_first_occurrence(spark):
    pair = ["a b c d e", "f g h i j"]
    short, long = "\n".join(pair * 6), "\n".join(pair * 20)
    docs = spark.createDataFrame([(1, short), (2, "new\n" + long)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in delete_repeated_runs(docs).collect()} == {1: short, 2: "new"}
    alone = docs.where("doc_id = 2")
    assert [r.text for r in delete_repeated_runs(alone).collect()] == ["new\n" + "\n".join(pair * 5)]


def test_every_deleted_line_survives_at_an_earlier_place(spark):
    rng = random.Random(3)
    pool = [" ".join(f"w{n}" for n in range(size)) + f" {size}" for size in (1, 3, 4, 7)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 30)))) for i in range(60)]
    kept = dict(delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), 12)
                .select("doc_id", "text").collect())
    seen = set()
    for doc, text in rows:
        left = set(kept[doc].split("\n"))
        assert set(text.split("\n")) <= seen | left
        seen |= left


def test_words_are_what_white_space_separates(spark):
    table = "\n".join("\t".join(f"w{n}" for n in range(start, start + 20)) for start in (0, 20, 40))
    indented = " " * 60 + "end"
    docs = spark.createDataFrame([(1, table), (2, "new\n" + table), (3, indented), (4, indented)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in delete_repeated_runs(docs).collect()} == {1: table, 2: "new", 3: indented, 4: indented}


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(2, passage, 1), (2, passage, 2), (None, "own\n" + passage, 3), (5, None, 4), (6, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int").withColumn("_deleted", F.lit(7)).withColumn("_owner", F.lit("x"))
    result = delete_repeated_runs(docs)
    assert result.columns == ["doc_id", "text", "at", "_deleted", "_owner", "deleted_lines"]
    assert sorted((r.at, r.text, r.deleted_lines) for r in result.collect() if r.text is not None) == [
        (1, "", 1), (2, "", 1), (3, "own\n" + passage, 0), (5, "", 0)]
    assert delete_repeated_runs(docs.limit(0)).count() == 0
