"""Phrases against a plain count, and the guarantee of merged summaries."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from deliverylens.llm import phrases as ph


def slow_phrases(rows, least, top, covered):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts.update((lang, *found[i:i + size]) for i in range(len(found) - size + 1))
    out = {}
    for (lang, *phrase), a in counts.items():
        if len(phrase) == 1 or a < least:
            continue
        if any(100 * b >= covered * a and phrase in (list(longer[:2]), list(longer[1:])) for (other, *longer), b in counts.items()
               if other == lang and len(longer) == 3 and len(phrase) == 2 and b >= least):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return [(lang, n, p.decode(), -a, left, right, words[lang], -score) for lang, found in sorted(out.items())
            for n, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("seed", range(3))
def test_phrases_match_a_plain_count(spark, seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "a", "É", "été", "x\xa0y", "new", "york", "city", "\x1c", "𝒳", "ﬀ"]
    rows = [(rng.choice(["en", "en", "fr", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randrange(90))))
            for _ in range(60)] + [("en", None), ("en", ""), (None, None), ("de", "New York City " * 12)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    got = [tuple(r) for r in ph.find_phrases(docs, least=4, top=25).orderBy("lang", "rank").collect()]
    assert got == slow_phrases(rows, 4, 25, 50) and len(got) > 30


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(5)
    keys = np.r_[rng.integers(0, 1 << 60, 6000), rng.zipf(1.4, 6000) % 500].astype(np.uint64)
    rng.shuffle(keys)
    least = 10
    capacity = len(keys) // least + 1
    merged = ph.Summary(capacity)
    for part in np.array_split(keys, 7):
        own = ph.Summary(capacity)
        for piece in np.array_split(part, 3):
            own.add(piece, np.ones(len(piece), np.int64))
        merged.add(own.keys, own.counts, own.deducted)
    found, counts = np.unique(keys, return_counts=True)
    assert 0 < merged.deducted < least and len(merged.keys) <= capacity
    assert set(found[counts >= least]) <= set(merged.survivors(least))


def test_long_text_is_read_in_parts():
    vocabulary, text = ph.Vocabulary(), "one two, three\tfour " * 50
    whole = np.concatenate(list(ph.word_numbers(text, vocabulary)))
    assert (np.concatenate(list(ph.word_numbers(text, vocabulary, step=7))) == whole).all() and len(whole) == 251


def test_no_rows_give_no_phrases(spark):
    assert ph.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
