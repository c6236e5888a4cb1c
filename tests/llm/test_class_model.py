"""Base scores against plain counting; the class model sums to one and beats single words on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from deliverylens.llm.class_model import (
    Sizes, cluster_words, count_words, encode_texts, ending_unit, frequent_words, score_texts, whole_words)
from deliverylens.sources.tables import materialise

SMALL = Sizes(words=40, endings=16, own_count=3, classes=6, rounds=5)


def held_out(doc):
    return doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2


def test_base_scores_match_plain_counting(spark):
    rng = random.Random(3)
    vocabulary = [f"W{i}é" if i % 3 else f"w{i}" for i in range(150)]
    rows = [(i, " ".join(rng.choices(vocabulary, range(1, 151), k=rng.randrange(50))), 1) for i in range(80)]
    rows += [(None, "None has A\tplace", 2), (90, None, 3), (91, "", 4), (3, rows[3][1], 5)]
    tokens = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split() + [0]
    counts = Counter(w for d, t, _ in rows if not held_out(d) for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((str(d), held_out(d), len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(
        math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens(t)), 6)) for d, t, _ in rows)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, row int"), SMALL).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_scores_match_a_plain_class_model(spark):
    """Scores computed word by word from the chosen classes, for words in memory, outside it, rare and unseen."""
    rng = random.Random(5)
    names = [a + b for a in "abcdefghij" for b in "uvwxyz"]
    rows = [(i, " ".join(rng.choices(names, range(len(names), 0, -1), k=rng.randrange(1, 30)))) for i in range(150)]
    rows += [(i, "never seen " + names[0]) for i in range(150, 170)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = [t.split() for d, t in rows if not held_out(d)]
    words, _ = frequent_words(count_words(docs.where(docs.doc_id.isin([d for d, _ in rows if not held_out(d)]))), SMALL.words)
    encoded, _ = materialise(encode_texts(docs.selectExpr("*", "crc32(string(doc_id)) % 7 = 2 held_out"), words, SMALL), "test")
    clusters = cluster_words(encoded.where("not held_out"), SMALL)
    own = {w.decode(): int(clusters.units[n]) for n, w in enumerate(words, 1)}
    others = {r.word.decode(): (r.n, r["class"]) for r in clusters.others.collect()}
    assert not own.keys() & others.keys()
    counts = Counter(w for t in train for w in t)
    assert {w: n for w, (n, _) in others.items()} == {w: n for w, n in counts.items() if w not in own}
    kind = lambda w: own[w] if w in own else others[w][1] if w in others else int(clusters.units[ending_unit(w.encode(), SMALL)])

    path = lambda t: [0, *map(kind, t), 0]
    pairs = Counter(p for t in train for p in zip(path(t), path(t)[1:]))
    before, after, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        before[a] += n
        after[b] += n
    kinds = Counter(map(kind, counts)) + Counter([0])

    def chance(a, b, n):
        share = (after[b] + 1) / (total + SMALL.classes)
        return (pairs[a, b] + 2 * share) / (before[a] + 2) * (n + 1) / (after[b] + kinds[b] + 1)

    want = {d: sum(math.log10(chance(a, b, n)) for a, b, n in zip(
        path(t.split()), path(t.split())[1:], [*(counts[w] for w in t.split()), len(train)])) for d, t in rows}
    got = {r.doc_id: r.score for r in score_texts(docs, SMALL).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[d], want[d], rel_tol=1e-9) for d in want)
    assert sum(chance(0, b, n) for b, n in [(kind(w), n) for w, n in counts.items()] + [(0, len(train))]) < 1


def test_words_outside_memory_find_the_class_of_their_like(spark):
    """Two kinds of words take turns. Words beyond those in memory join their kind, and rounds never lower the likelihood."""
    rng = random.Random(7)
    left, right = [f"l{i}x" for i in range(40)], [f"r{i}x" for i in range(40)]
    weights = [60] * 10 + [5] * 30
    rows = [(" ".join(w for _ in range(10) for w in (rng.choices(left, weights)[0], rng.choices(right, weights)[0])), i) for i in range(300)]
    docs = spark.createDataFrame(rows, "text string, doc_id long").selectExpr("*", "false held_out")
    sizes = Sizes(words=20, endings=4, own_count=5, classes=3, rounds=8)
    words, _ = frequent_words(count_words(docs), sizes.words)
    clusters = cluster_words(encode_texts(docs, words, sizes), sizes)
    assert clusters.likelihoods == sorted(clusters.likelihoods) and len(clusters.likelihoods) > 1
    found = {r.word[:1]: set() for r in clusters.others.collect()}
    for r in clusters.others.collect():
        found[r.word[:1]].add(r["class"])
    assert len(found) == 2 and all(len(c) == 1 for c in found.values()) and found[b"l"] != found[b"r"]


def test_blocks_name_each_word_once_and_leave_the_classes_as_they_are(spark):
    """Many texts share a block, which spells a word outside memory once, however often it occurs; block size changes no class."""
    rng = random.Random(11)
    names = [a + b for a in "abcdefghij" for b in "uvwxyz"]
    rows = [(i, " ".join(rng.choices(names, range(len(names), 0, -1), k=rng.randrange(30)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).selectExpr("*", "doc_id % 7 = 2 held_out")
    words, _ = frequent_words(count_words(docs.where("not held_out")), SMALL.words)
    found = []
    for most in (1 << 20, 200):
        encoded, _ = materialise(encode_texts(docs, words, SMALL, most), "test", rows_at_once=1)
        blocks = {r.block: r for r in encoded.collect()}
        assert sorted(d for r in blocks.values() for d in r.docs) == list(range(200))
        assert all(len(set(r.others)) == len(r.others) and r.held_out == (d % 7 == 2) for r in blocks.values() for d in r.docs)
        others = cluster_words(encoded, SMALL).others.collect()
        assert all(blocks[p.block].others[p.number] == r.word for r in others for p in r.places)
        assert sum(len(r.places) for r in others) == sum(len(r.others) for r in blocks.values())
        found.append((len(blocks), sorted((r.word, r.n, r["class"]) for r in others)))
    assert found[0][0] == 2 and found[1][0] > 10 and found[0][1] == found[1][1]


def test_words_stay_whole_across_batches():
    rows = pa.RecordBatch.from_pydict({"word": [b"a", b"a", b"b", b"b", b"b", b"b", b"c"], "at": range(7)})
    parts = list(whole_words(iter([rows.slice(0, 1), rows.slice(1, 2), rows.slice(3, 1), rows.slice(4, 0), rows.slice(4)])))
    assert [p.column("at").to_pylist() for p in parts] == [[0, 1], [2, 3, 4, 5], [6]]


def test_classes_beat_single_words_on_held_out_texts(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    got = [r for r in score_texts(docs, Sizes(words=2_000, endings=256, classes=24)).collect() if r.held_out]
    assert len(got) > 80
    assert sum(r.score for r in got) > 0.97 * sum(r.base_score for r in got)
    assert np.mean([r.score > r.base_score for r in got if r.n_tokens > 50]) > 0.95


def test_empty_input_gives_no_rows(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), SMALL).count() == 0
