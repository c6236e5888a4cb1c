"""Patterns against their plain form, slopes against differences, and accuracy on held-out examples.

All addresses and numbers in here are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from deliverylens.llm import personal_data as pd


@pytest.fixture(scope="module")
def model():
    return pd.train(*pd.made_up_windows(3000))


def slow_patterns(text):
    luhn = lambda d: sum(int(c) if n % 2 == 0 else sum(divmod(2 * int(c), 10)) for n, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, fits) in rules.items() for m in re.finditer(rule, text) if fits(m)]


def test_patterns_match_their_plain_form():
    rng = random.Random(7)
    parts = ["a", "Z9", "@", "@", ".", "-", "_", "+", " ", "1", "25", "255", "0256", "(", ")", "é", "٣", "4111 1111 1111 1111", "1.2.3.4",
             "+1 (555) 010-9999", "x.y@z.org", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        assert pd.pattern_spans(text) == slow_patterns(text), repr(text)


def test_slopes_are_those_of_the_likelihood():
    rng = np.random.default_rng(4)
    windows, labels = pd.made_up_windows(3)
    windows, labels = windows[:, :20], labels[:, :20] // 9
    model = pd.Tagger(*(rng.normal(size=s) * 0.3 for s in ((2, pd.SYMBOLS, 12), (2, 3, 12), (6, pd.LABELS), (pd.LABELS, pd.LABELS))))
    _, slopes = model.gradients(windows, labels)
    symbol = windows[0, 4]
    for weight, slope, place in zip((model.inputs, model.inputs, model.states, model.outputs, model.moves), (slopes[0], *slopes),
                                    ((0, symbol, 7), (1, symbol, 2), (1, 2, 4), (4, 1), (0, 0))):
        weight[place] += 1e-4
        up = model.gradients(windows, labels)[0]
        weight[place] -= 2e-4
        down = model.gradients(windows, labels)[0]
        weight[place] += 1e-4
        assert (up - down) / 2e-4 == pytest.approx(slope[place], rel=0.05, abs=2e-3)


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(5)
    model = pd.Tagger.fresh(4)
    model.moves[:] = rng.normal(size=model.moves.shape)
    window = rng.integers(1, pd.SYMBOLS, (1, 4)).astype(np.uint8)
    scores = model.emissions(model.read(window)[0])[0]
    value = lambda y: scores[range(4), y].sum() + sum(model.moves[a, b] for a, b in zip(y, y[1:]))
    assert tuple(model.decode(window)[0][0]) == max(itertools.product(range(pd.LABELS), repeat=4), key=value)


def test_held_out_examples_are_labelled_well(model):
    windows, labels = pd.made_up_windows(500, seed=99)
    found = model.decode(windows)[0]
    assert (found[labels > 0] == labels[labels > 0]).mean() > 0.94
    assert (found[labels == 0] == 0).mean() > 0.98


def test_the_model_adds_what_patterns_miss(model):
    words = "some plain words of an ordinary text "
    numbers = {"card": "4111 1111 1111 1112", "phone": "(555) 010-9999", "email": "ann.lee@mail.example.org"}
    for before in (0, 1, 2, 5):  # over different window edges
        for kind, number in numbers.items():
            text = words * before + number + ", " + words
            (plain, found), = pd.all_spans([text], model)
            start = len(words) * before
            assert found == [(kind, start, start + len(number))] and bool(plain) == (kind == "email")
    plain_texts = [words * 20, "Version 2.0.1 of 2024-05-01, 12:30:00, costs $1,234.50 for 300 users", "commit 3f2a9b1c4d5e6f708192a3b4c5d6e7f801234567"]
    assert pd.all_spans([*plain_texts, None, ""], model) == [([], [])] * 5


def test_windows_are_reconciled():
    cut = [(10, 48, 3.0, "email", False, True), (30, 70, 2.0, "email", True, False)]
    assert pd.reconciled(cut) == [("email", 10, 70)]
    rivals = [(0, 10, 2.0, "card", False, False), (8, 20, 3.0, "phone", False, False), (20, 30, 1.0, "card", False, False), (8, 20, 3.0, "phone", False, False)]
    assert pd.reconciled(rivals) == [("phone", 8, 20), ("card", 20, 30)]
    assert pd.reconciled([]) == []


def test_rows_of_a_table(spark, model):
    text = "Call +1 (555) 010-9999 or write to a@b.org from 10.0.0.1."
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (None, text, "z"), (2, None, ""), (3, "", ""), (4, "word " * 50000 + text, "")],
                                 "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pd.find_personal_data(docs, model).collect()}
    assert len(rows) == 5 and rows[1].base_spans == "email:35:42,ip:48:56,phone:5:22" == rows[None].spans
    assert rows[4].spans == "email:250035:250042,ip:250048:250056,phone:250005:250022"
    assert (rows[2].n_email, rows[2].spans, rows[3].base_spans) == (0, "", "")
    assert pd.find_personal_data(docs.limit(0), model).count() == 0
    windows, labels = pd.labelled_windows(docs, 3)
    assert windows.shape == labels.shape == (3, pd.WIDTH) and labels.any()
    assert len(pd.labelled_windows(docs.limit(0), 3)[0]) == 0
