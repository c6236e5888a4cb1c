"""Document quality from a labelling of its lines by a linear-chain random field.

Each line is content or boilerplate. A conditional random field scores a line
by its make-up (case, symbols, separators, punctuation, length, repetition) and
by the label of the line before it; Viterbi decoding finds the best labelling
of the whole document, and the share of words in content lines decides whether
the document stays. The field is trained here, on a bounded sample of documents
with a quality label. These labels hold for documents, not for lines, so lines
of bad documents are first taken as boilerplate and then relabelled by the
field itself before it is trained again.

Documents that are very short or repeat themselves are dropped beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.tables import read_table

SPACES, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
REPEAT_WORDS = 8
#: Odd multipliers that turn the hashes of eight words into one.
MIX = np.random.default_rng(8).integers(1 << 62, 1 << 63, REPEAT_WORDS, np.uint64) | np.uint64(1)
CLASSES = ("space", "lower", "upper", "digit", "symbol", "stop", "other")
FEATURES = 26


def _byte_classes() -> np.ndarray:
    table = np.full(256, CLASSES.index("lower"), np.uint8)  # letters beyond ASCII are mostly lower case
    members = {"space": SPACES, "upper": bytes(range(65, 91)), "digit": b"0123456789", "symbol": SYMBOLS + b"!=_~^{}[]@\\+/",
               "stop": b".,;:?", "other": b"\"'()-`"}
    for name, chars in members.items():
        table[list(chars)] = CLASSES.index(name)
    return table


BYTE_CLASS = _byte_classes()


def repeated_words(words: list[bytes]) -> int:
    """Words inside eight-word windows that occur at least twice in the text."""
    if len(words) <= REPEAT_WORDS:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - REPEAT_WORDS + 1
    windows = np.zeros(n, np.uint64)
    for k, factor in enumerate(MIX):
        windows += (hashes[k:k + n] ^ hashes[k:k + n] >> np.uint64(29)) * factor
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines that hold a word: feature rows, words per line, and the number of the text."""
    data, owner, again, same = [], [], [], []
    for number, text in enumerate(texts):
        seen: set[bytes] = set()
        for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
            if words := line.split():
                data.append(line + b"\n")
                owner.append(number)
                same.append(1 - len(set(words)) / len(words))
                again.append(line in seen)
                seen.add(line)
    if not data:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0), np.zeros(0, np.int64)
    flat = BYTE_CLASS[np.frombuffer(b"".join(data), np.uint8)]
    starts = np.r_[0, np.cumsum([len(line) for line in data])[:-1]]
    counts = np.stack([np.add.reduceat(flat == k, starts, dtype=np.int64) for k in range(len(CLASSES))], 1)
    space = flat == CLASSES.index("space")
    words = np.add.reduceat(np.r_[False, ~space[:-1]] & space, starts, dtype=np.int64)
    letters = counts[:, 1] + counts[:, 2] + 1e-9
    marks = counts[:, 3:] / (counts[:, 1:].sum(1, keepdims=True) + 1e-9)
    upper = counts[:, 2] / letters
    symbol = counts[:, 4] / words
    steps = lambda value, *limits: np.stack([value > limit for limit in limits], 1)
    rows = np.concatenate([np.ones((len(data), 1)), marks, steps(upper, .1, .3, .6, .9), steps(symbol, 0, .1, .3, .6, 1),
                           steps(words, 1, 3, 8, 20), steps(letters / words, 3, 6, 10), np.array(again)[:, None],
                           steps(np.array(same), .5, .65, .8), (counts[:, 5] == 0)[:, None]], 1)
    return rows.astype(np.float32), words, np.array(owner)


class Chains:
    """Line sequences laid out so that step t of every document is one slice (longest documents first)."""

    def __init__(self, owner: np.ndarray):
        _, first, length = np.unique(owner, return_index=True, return_counts=True)
        longest = np.argsort(-length, kind="stable")
        self.first, length = first[longest], length[longest]
        steps = int(length[0]) if len(length) else 0
        self.alive = np.searchsorted(-length, -np.arange(steps), side="left")

    def step(self, t: int) -> np.ndarray:
        return self.first[:self.alive[t]] + t


@dataclass
class LineField:
    """Weights of the field: ``emission`` scores content against boilerplate, ``moves`` the label before and after."""

    emission: np.ndarray
    moves: np.ndarray

    def decode(self, rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The best label of each line (1: content); ties go to content."""
        chains, labels = Chains(owner), np.ones(len(rows), np.int64)
        if not len(chains.alive):
            return labels
        score = np.stack([np.zeros(len(rows)), rows @ self.emission], 1)
        came_from = np.zeros((len(rows), 2), np.int64)
        best = score[chains.step(0)]
        for t in range(1, len(chains.alive)):
            at = chains.step(t)
            ways = best[:len(at), :, None] + self.moves
            came_from[at] = 1 - ways[:, ::-1].argmax(1)
            best[:len(at)] = ways.max(1) + score[at]
        now = (best[:, 1] >= best[:, 0]).astype(np.int64)
        for t in range(len(chains.alive) - 1, -1, -1):
            at = chains.step(t)
            labels[at] = now[:len(at)]
            now[:len(at)] = came_from[at, now[:len(at)]]
        return labels

    def gradient(self, rows: np.ndarray, chains: Chains, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected counts, by the forward-backward recursions."""
        score = np.stack([np.zeros(len(rows)), rows @ self.emission], 1)
        forward, backward = np.zeros((len(rows), 2)), np.zeros((len(rows), 2))
        moves = np.zeros((2, 2))
        forward[chains.step(0)] = score[chains.step(0)]
        for t in range(1, len(chains.alive)):
            at = chains.step(t)
            ways = forward[at - 1][:, :, None] + self.moves
            forward[at] = np.logaddexp(ways[:, 0], ways[:, 1]) + score[at]
        for t in range(len(chains.alive) - 1, 0, -1):
            at = chains.step(t)
            ways = self.moves + (score[at] + backward[at])[:, None, :]
            backward[at - 1] = np.logaddexp(ways[:, :, 0], ways[:, :, 1])
            joint = forward[at - 1][:, :, None] + ways
            total = np.logaddexp.reduce(joint.reshape(len(at), 4), 1)
            moves -= np.exp(joint - total[:, None, None]).sum(0)
            np.add.at(moves, (labels[at - 1], labels[at]), 1)
        both = forward + backward
        content = np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1]))
        return (labels - content) @ rows, moves


def train(rows: np.ndarray, owner: np.ndarray, good: np.ndarray, rounds: int = 3, steps: int = 80) -> LineField:
    """Fit the field to lines of documents labelled ``good`` or not, relabelling bad documents in between."""
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    if not len(rows):
        return field
    chains, labels = Chains(owner), good.astype(np.int64)
    for _ in range(rounds):
        size = [np.zeros(FEATURES), np.zeros((2, 2))]
        for _ in range(steps):  # gradient ascent with a step size per weight
            for k, (weight, slope) in enumerate(zip((field.emission, field.moves), field.gradient(rows, chains, labels))):
                slope = slope / len(rows) - 1e-4 * weight
                size[k] += slope * slope
                weight += 0.5 * slope / (np.sqrt(size[k]) + 1e-8)
        labels = np.where(good, 1, field.decode(rows, owner))
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000, sample_lines: int = 200) -> LineField:
    """Train on at most ``sample_docs`` labelled documents and the first ``sample_lines`` lines of each.

    The sample is drawn by hash. Without any labelled document the field has no
    preference, and every line counts as content.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column("text"), batch.column("quality")):
                rows = line_features([text.as_py()])[0][:sample_lines]
                yield pa.RecordBatch.from_arrays([pa.array([quality.as_py() > 0]), pa.array([rows.tobytes()])],
                                                 ["good", "lines"])

    sampled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    found = sampled.mapInArrow(features, "good boolean, lines binary").limit(2 * sample_docs).collect()
    blocks = [np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES) for r in found]
    counts = [len(b) for b in blocks]
    return train(np.concatenate(blocks) if blocks else np.zeros((0, FEATURES)), np.repeat(np.arange(len(blocks)), counts),
                 np.repeat([r.good for r in found], counts).astype(bool))


def judge(texts: list[str | None], field: LineField, least_share: float) -> dict[str, list]:
    """Counts and verdict of each text."""
    counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, 5)
    rows, words, owner = line_features(texts)
    content = np.bincount(owner, words * field.decode(rows, owner), len(texts))
    share = content / np.maximum(np.bincount(owner, words, len(texts)), 1)
    failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
    return dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), counts.T)) | {
        "base_failed": failed, "content_share": share, "kept": ~failed & (share >= least_share)}


JUDGED = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def judge_documents(docs: DataFrame, field: LineField, least_share: float = 0.5) -> DataFrame:
    """Counts, content share and verdict, one row per document.

    A document fails beforehand with fewer than 20 words or with over 30% of
    its words in repeated eight-word windows. A null text counts as empty and
    fails; repeated rows and null ids are judged like others; extra columns are
    ignored; an empty input gives no rows.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                found = judge(part.column("text").to_pylist(), field, least_share)
                columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           "content_share", "kept"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[c]) for c in columns)],
                                                 ["doc_id", *columns])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(apply, JUDGED)


def keep_good_documents(docs: DataFrame, field: LineField, least_share: float = 0.5) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    columns = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = columns.index("text")
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                yield part.filter(pa.array(judge(part.column(place).to_pylist(), field, least_share)["kept"]))

    return docs.mapInArrow(apply, docs.schema)


def run_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document, by a line field trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return judge_documents(docs, fit_line_field(docs, read_table(spark, folder, "labels")))
