"""Counts against plain loops, decoding against all labellings, and accuracy on held-out documents."""

import itertools
import random

import numpy as np
import pytest

from deliverylens.llm import line_quality as lq


def slow_repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_counts_match_plain_loops():
    rng = random.Random(6)
    for _ in range(60):
        text = " ".join(rng.choice(["a", "b", "é\n", "\n\n", "#x", " |"]) for _ in range(rng.randrange(60)))
        text += text[:rng.randrange(40)]
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.strip()]
        assert lq.text_counts(text) == (len(words), sum(not c.isspace() for c in text), sum(c in "#*$%&|<>" for c in text),
                                        sum(x in lines[:i] for i, x in enumerate(lines)), slow_repeated(words))
    assert lq.text_counts(None) == (0, 0, 0, 0, 0)


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(2)
    field = lq.LineField(rng.normal(size=lq.FEATURES), rng.normal(size=(2, 2)))
    owner = np.repeat([0, 1, 4, 5], [5, 1, 7, 2])
    rows = rng.normal(size=(len(owner), lq.FEATURES))
    got = field.decode(rows, owner)
    for doc in set(owner):
        score = rows[owner == doc] @ field.emission
        value = lambda y: sum(s for s, k in zip(score, y) if k) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(got[owner == doc]) == max(itertools.product((0, 1), repeat=len(score)), key=value)


def test_gradient_is_that_of_the_likelihood():
    rng = np.random.default_rng(3)
    rows, labels = rng.normal(size=(4, lq.FEATURES)), np.array([1, 0, 0, 1])
    chains = lq.Chains(np.zeros(4, int))

    def likelihood(field):
        score = rows @ field.emission
        value = lambda y: sum(s for s, k in zip(score, y) if k) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
        return value(labels) - np.logaddexp.reduce([value(y) for y in itertools.product((0, 1), repeat=4)])

    field = lq.LineField(rng.normal(size=lq.FEATURES) / 9, rng.normal(size=(2, 2)))
    emission, moves = field.gradient(rows, chains, labels)
    for weight, slope, place in ((field.emission, emission, 3), (field.moves, moves, (0, 1)), (field.moves, moves, (1, 1))):
        weight[place] += 1e-5
        up = likelihood(field)
        weight[place] -= 2e-5
        assert (up - likelihood(field)) / 2e-5 == pytest.approx(slope[place], abs=1e-4)
        weight[place] += 1e-5


def test_held_out_documents_are_judged_well(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    field = lq.fit_line_field(docs, labels.where("doc_id % 2 = 0"))
    judged = lq.judge_documents(docs, field).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    assert len(good) > 100 and np.mean(good) > 0.98
    assert np.mean([r.kept for r in judged if r.quality == 0]) < 0.4


def test_odd_rows(spark):
    good = "This is a plain line of words with nothing strange in it.\n" + " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, None, 0), (None, good, 1), (2, "", 2), (3, good, 3), (3, good, 4)],
                                 "doc_id long, text string, kept int")
    no_labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    field = lq.fit_line_field(docs, no_labels)
    assert sorted((str(r.doc_id), r.kept) for r in lq.judge_documents(docs, field).collect()) == [
        ("1", False), ("2", False), ("3", True), ("3", True), ("None", True)]
    kept = lq.keep_good_documents(docs, field)
    assert kept.columns == docs.columns and sorted(r.kept for r in kept.collect()) == [1, 3, 4]
    assert lq.judge_documents(docs.limit(0), field).count() == 0
