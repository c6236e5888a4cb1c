"""Sampled segmentations decode to the text, are distinct, and follow the exact distribution."""

import math
import os
from collections import Counter

import numpy as np

from deliverylens.llm.sampled_pieces import SPACE, PieceLattice, decode_segmentations, sample_segmentations, sample_text, sample_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_segmentations(lattice, text):
    """Every segmentation of a short text and its exact probability."""
    found = {}

    def go(at, ids, weight):
        if at == len(text):
            found[tuple(ids)] = weight
        for end in range(at + 1, len(text) + 1):
            piece = lattice.pieces.get(text[at:end])
            if piece is not None:
                go(end, [*ids, piece], weight * lattice.weight[piece])

    go(0, [], 1.0)
    total = sum(found.values())
    return {ids: w / total for ids, w in found.items()}


def test_samples_without_replacement_follow_the_distribution():
    lattice = PieceLattice(MODEL)
    exact = all_segmentations(lattice, SPACE + "to" + SPACE + "ab")
    assert len(exact) > 8
    draws = [[tuple(s[0]) for s in sample_text(lattice, "to ab", seed, 2)] for seed in range(12_000)]
    assert all(a != b for a, b in draws)
    first, pair = Counter(a for a, _ in draws), Counter(draws_ for draws_ in map(tuple, draws))
    for ids, p in exact.items():
        assert abs(first[ids] / len(draws) - p) < 5 * math.sqrt(p / len(draws)) + 1e-3
        for other, q in exact.items():
            if other != ids:
                want = p * q / (1 - p)
                assert abs(pair[ids, other] / len(draws) - want) < 5 * math.sqrt(want / len(draws)) + 1e-3
    for ids, log_prob, inclusion in sample_text(lattice, "to ab", 7, 3):
        assert math.isclose(math.exp(log_prob), exact[tuple(ids)], rel_tol=1e-6) and 0 < inclusion <= 1


def test_inclusion_scores_weight_the_sample_to_the_whole():
    lattice = PieceLattice(MODEL)
    sums = [sum(math.exp(p) / q for _, p, q in sample_text(lattice, "to ab", seed, 4)) for seed in range(3000)]
    assert abs(np.mean(sums) - 1) < 0.05


def test_all_segmentations_are_drawn_once():
    lattice = PieceLattice(MODEL)
    exact = all_segmentations(lattice, SPACE + "the")
    drawn = sample_text(lattice, "the", 1, 500)
    assert {tuple(ids) for ids, _, _ in drawn} == set(exact) and len(drawn) == len(exact)
    assert all(inclusion == 1 for _, _, inclusion in drawn)


def test_long_words_have_one_lattice():
    """Log-probabilities of long words against a plain sum over all their segmentations."""
    lattice = PieceLattice(MODEL)
    for text in ["the" * 40, "-" * 100, " " * 70 + "ab", "information" * 300]:
        word = SPACE + text.replace(" ", SPACE)
        total = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            ways = [total[start] + math.log(lattice.weight[lattice.pieces[word[start:end]]])
                    for start in range(max(0, end - 40), end) if word[start:end] in lattice.pieces]
            total[end] = max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways))
        for ids, log_prob, _ in sample_text(lattice, text, 1, 3):
            want = sum(math.log(lattice.weight[i]) for i in ids) - total[-1]
            assert math.isclose(log_prob, want, rel_tol=1e-6, abs_tol=1e-6)


def test_samples_decode_to_the_text(spark):
    texts = [None, "", " ", "a", "Ein Wort  mehr\nund\té 日本 \U0001f600 ", "x" * 300, "one two three " * 60, "\U0001f600" * 120,
             " " * 500 + "end"]
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(3, "a", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    samples = sample_segmentations(docs, MODEL, 3)
    got = decode_segmentations(samples, MODEL).collect()
    for row in got:
        assert row.text == ("no id" if row.doc_id is None else texts[row.doc_id] or "")
    assert Counter(r.doc_id for r in got)[6] == 3 and Counter(r.doc_id for r in got)[0] == 1
    assert len({bytes(r.ids) for r in samples.collect() if r.doc_id == 6}) == 3
    assert sample_segmentations(docs.limit(0), MODEL).count() == 0


def test_samples_do_not_depend_on_the_texts_beside_them():
    lattice = PieceLattice(MODEL)
    texts, seeds = ["one two", None, "three\nfour", "one"], [3, 4, 5, 6]
    together = sample_texts(lattice, texts, seeds, 3)
    for text, seed, samples in zip(texts, seeds, together):
        alone = sample_text(lattice, text, seed, 3)
        assert [s[0].tolist() for s in alone] == [s[0].tolist() for s in samples]
