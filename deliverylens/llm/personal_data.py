"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written by the book. A character model adds the rest, such
as card numbers with a wrong check digit, numbers that run into each other, or
phone numbers without a country code: a bidirectional LSTM scores the labels of
each character, and a conditional random field the way from one label to the next.
It is trained here, on the driver, from labelled spans: those that the patterns
find in a bounded sample of the corpus, and made-up ones in common notations among
dates, prices, versions and the like.

Texts are read in windows that overlap by half. Each window is decoded on its own;
spans that reach over a window's edge are joined, and of spans that disagree the
set with the highest total score is kept. Only windows with an @ or four digits are
read, since every kind needs one or the other.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
TRIGGER = re.compile(r"[0-9@]")

WIDTH, STEP = 96, 48
#: One symbol each: beyond the text, lower case, upper case, digit, beyond ASCII, control; then every mark by itself.
MARKS = " \n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SYMBOLS = 6 + len(MARKS)
DIGIT, AT = 3, 6 + MARKS.index("@")
LABELS = 1 + 2 * len(KINDS)  # outside; then for each kind its first and its other characters


def _symbol_table() -> np.ndarray:
    table = np.full(129, 5, np.uint8)
    table[128] = 4
    for symbol, chars in ((1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58))):
        table[list(chars)] = symbol
    table[[ord(c) for c in MARKS]] = np.arange(len(MARKS)) + 6
    return table


SYMBOL = _symbol_table()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = NO_DIGIT.sub("", match[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


def text_symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return SYMBOL[np.minimum(codes, 128)]


def text_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and symbols of the windows that can hold personal data."""
    symbols = text_symbols(text)
    count = max(1, -(-len(symbols) // STEP))
    padded = np.zeros((count + 1) * STEP, np.uint8)
    padded[:len(symbols)] = symbols
    halves = padded.reshape(-1, STEP)
    digits, ats = (halves == DIGIT).sum(1), (halves == AT).any(1)
    chosen = np.flatnonzero((digits[:-1] + digits[1:] >= 4) | ats[:-1] | ats[1:])
    return chosen * STEP, np.concatenate((halves[chosen], halves[chosen + 1]), 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of the model. The first axis of the recurrent ones is the reading direction."""

    inputs: np.ndarray   # (2, symbols, 4 * size): gates in, forget, out, and the new value
    states: np.ndarray   # (2, size, 4 * size)
    outputs: np.ndarray  # (2 * size, labels)
    moves: np.ndarray    # (labels, labels): from the label before to the next

    @classmethod
    def fresh(cls, size: int = 16, seed: int = 1) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(size)).astype(np.float32)
        model = cls(draw(2, SYMBOLS, 4 * size), draw(2, size, 4 * size), draw(2 * size, LABELS), np.zeros((LABELS, LABELS), np.float32))
        model.inputs[:, :, size:2 * size] += 1  # remember at first
        for kind in range(len(KINDS)):
            inside = 2 * kind + 2
            model.moves[[k for k in range(LABELS) if k not in (inside - 1, inside)], inside] = -1e4  # a span starts with its first character
        return model

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """States of all characters in both directions (2, windows, width, size), and what training needs."""
        size = self.states.shape[1]
        both = np.stack((windows, windows[:, ::-1]))
        pre = np.stack([self.inputs[d][both[d]] for d in (0, 1)])
        h = cell = np.zeros((2, len(windows), size), np.float32)
        states, trace = np.zeros((*both.shape, size), np.float32), []
        for t in range(both.shape[2]):
            z = pre[:, :, t] + h @ self.states
            gates, new = _sigmoid(z[..., :3 * size]), np.tanh(z[..., 3 * size:])
            before, cell = cell, gates[..., size:2 * size] * cell + gates[..., :size] * new
            squashed = np.tanh(cell)
            trace.append((h, before, gates, new, squashed))
            h = gates[..., 2 * size:] * squashed
            states[:, :, t] = h
        return states, trace

    def emissions(self, states: np.ndarray) -> np.ndarray:
        """Score of each label for each character."""
        return np.concatenate((states[0], states[1][:, ::-1]), 2) @ self.outputs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean log-likelihood of the labels, and its slope by each weight."""
        states, trace = self.read(windows)
        scores, (n, width), size = self.emissions(states), windows.shape, self.states.shape[1]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, width):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
        for t in range(width - 2, -1, -1):
            backward[:, t] = _log_sum(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)
        slope = -np.exp(forward + backward - total[:, None, None])
        joint = forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None] - total[:, None, None, None]
        moves = -np.exp(joint).sum((0, 1))
        rows, columns = np.arange(n)[:, None], np.arange(width)
        slope[rows, columns, labels] += 1
        np.add.at(moves, (labels[:, :-1], labels[:, 1:]), 1)
        value = scores[rows, columns, labels].sum() + self.moves[labels[:, :-1], labels[:, 1:]].sum() - total.sum()

        joined = np.concatenate((states[0], states[1][:, ::-1]), 2)
        outputs = joined.reshape(-1, 2 * size).T @ slope.reshape(-1, LABELS)
        back = slope @ self.outputs.T
        from_above = np.stack((back[..., :size], back[:, ::-1, size:]))
        gates_slope = np.zeros((2, n, width, 4 * size), np.float32)
        own, dh, dcell = np.zeros_like(self.states), 0.0, 0.0
        for t in range(width - 1, -1, -1):
            h, before, gates, new, squashed = trace[t]
            enter, forget, leave = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
            dh = dh + from_above[:, :, t]
            dcell = dcell + dh * leave * (1 - squashed ** 2)
            dgates = np.concatenate((dcell * new, dcell * before, dh * squashed), 2) * gates * (1 - gates)
            dz = np.concatenate((dgates, dcell * enter * (1 - new ** 2)), 2)
            gates_slope[:, :, t] = dz
            own += h.transpose(0, 2, 1) @ dz
            dh, dcell = dz @ self.states.transpose(0, 2, 1), dcell * forget
        inputs = np.zeros_like(self.inputs)
        for d, symbols in enumerate((windows, windows[:, ::-1])):
            shown = (symbols.reshape(-1) == np.arange(SYMBOLS)[:, None]).astype(np.float32)
            inputs[d] = shown @ gates_slope[d].reshape(-1, 4 * size)
        return float(value) / n, [g / n for g in (inputs, own, outputs, moves)]

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best labels of each window, and by how much each character prefers its label to being outside."""
        scores = self.emissions(self.read(windows)[0])
        n, width = windows.shape
        came_from, best = np.zeros((n, width, LABELS), np.int8), scores[:, 0]
        for t in range(1, width):
            ways = best[:, :, None] + self.moves
            came_from[:, t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        labels = np.zeros((n, width), np.int64)
        labels[:, -1] = best.argmax(1)
        rows = np.arange(n)
        for t in range(width - 1, 0, -1):
            labels[:, t - 1] = came_from[rows, t, labels[:, t]]
        return labels, np.take_along_axis(scores, labels[..., None], 2)[..., 0] - scores[..., 0]


def train(windows: np.ndarray, labels: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.03, size: int = 16) -> Tagger:
    """Fit a model to labelled windows by gradient ascent with adaptive steps."""
    model, rng = Tagger.fresh(size), np.random.default_rng(2)
    weights = [model.inputs, model.states, model.outputs, model.moves]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), batch)
        _, slopes = model.gradients(windows[chosen], labels[chosen])
        norm = np.sqrt(sum(float((s ** 2).sum()) for s in slopes))
        for w, slope, m, v in zip(weights, slopes, mean, square):
            slope = slope * min(1, 5 / (norm + 1e-9))
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            w += rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


#: Notations of made-up examples: # is a digit, a a letter, w a word of letters.
NOTATIONS = {
    "email": ("w@w.w", "w.w@w.w", "w##@w#.w.w", "w_w@w-w.w", "w.##@w#.w.w", "w+w@w.w.w"),
    "ip": ("#.#.#.#", "##.##.#.##", "###.###.#.#", "###.###.###.###", "##.###.##.###"),
    "card": ("################", "#### #### #### ####", "####-####-####-####", "###############", "#### ###### #####", "#############"),
    "phone": ("+# (###) ###-####", "+# ### ### ####", "+## ### #######", "+##########", "(###) ###-####", "###-###-####", "+## (#) ## ####-####",
              "###.###.####", "+##-##-########"),
    None: ("####", "##.##.####", "####-##-##", "##:##:##", "#.#.#", "#,###.##", "#,###,###", "a#a##a####a###aa#a#a##a#a###aa##", "AA-#####", "#######",
           "##########", "#.########", "##%", "####-####", "w#", "##-##", "@w", "w @ w", "####-##-##T##:##:##", "w/##/###", "#.#", "#### - ####", "##########.###",
           "a###a####a##a######a#a####a##########aa#"),
}


def made_up_windows(count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows of words with personal data and other numbers in between, and the labels of their characters."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aaaaaaaé") for _ in range(rng.randrange(2, 10)))
    fill = {"#": lambda: "0", "w": word, "a": lambda: "a"}
    windows, labels = np.zeros((count, WIDTH), np.uint8), np.zeros((count, WIDTH), np.int64)
    for row in range(count):
        text, marks = "", []
        while len(text) < 2 * WIDTH:
            kind = rng.choice((*KINDS, None, None))
            for part in (word(), rng.choice((" ", " ", " ", ", ", ": ", "\n", " (", "")) or " ", None, rng.choice((" ", " ", ". ", ", ", "\n", "%%% ", "!! ", ") ", " | "))):
                start = len(text)
                if part is not None:
                    text += part
                elif rng.random() < 0.6:
                    text += "".join(fill.get(c, lambda c=c: c)() for c in rng.choice(NOTATIONS[kind]))
                    if kind:
                        marks.append((kind, start, len(text)))
        first = rng.randrange(WIDTH)
        windows[row] = text_symbols(text)[first:first + WIDTH]
        labels[row] = span_labels(marks, len(text))[first:first + WIDTH]
    return windows, labels


def span_labels(spans: list[tuple[str, int, int]], size: int) -> np.ndarray:
    labels = np.zeros(size, np.int64)
    for kind, start, end in spans:
        labels[start:end] = 2 * KINDS.index(kind) + 2
        labels[start] -= 1
    return labels


def labelled_windows(docs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` windows of the corpus, drawn by hash, labelled by the patterns.

    A window in which a long number matches no pattern is left out: what it is, the patterns cannot say.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[bytes, bytes]] = []
            for text in batch.column("text"):
                text = text.as_py()
                if not text or not TRIGGER.search(text):
                    continue
                starts, windows = text_windows(text)
                if len(starts):
                    labels = np.zeros(len(text) + 2 * WIDTH, np.int8)
                    labels[:len(text)] = span_labels(sorted(pattern_spans(text), key=lambda x: KINDS.index(x[0])), len(text))
                    for start, symbols in zip(starts, windows):
                        own = labels[start:start + WIDTH]
                        if ((symbols == DIGIT) & (own == 0)).sum() < 7:
                            found.append((symbols.tobytes(), own.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], ["symbols", "labels"])

    sample = docs.select("text").mapInArrow(label, "symbols binary, labels binary").orderBy(
        F.xxhash64("symbols", "labels"), "symbols", "labels").limit(most).collect()
    return (np.frombuffer(b"".join(r.symbols for r in sample), np.uint8).reshape(-1, WIDTH),
            np.frombuffer(b"".join(r.labels for r in sample), np.int8).reshape(-1, WIDTH).astype(np.int64))


def fit_tagger(docs: DataFrame, sample: int = 2000, made_up: int = 4000) -> Tagger:
    """Train on ``sample`` windows of the corpus at most, and on ``made_up`` examples."""
    parts = labelled_windows(docs, sample), made_up_windows(made_up)
    return train(*(np.concatenate(side) for side in zip(*parts)))


def trimmed(kind: str, start: int, end: int, text: str) -> tuple[str, int, int] | None:
    """A span without marks and spaces at its ends; None if it lacks what its kind has in any notation."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    found = text[start:end]
    if kind == "email":
        name, _, host = found.partition("@")
        return (kind, start, end) if name and "." in host and not re.search(r"\s", found) else None
    if text[max(start - 1, 0):start].isalnum() or text[end:end + 1].isalnum() or re.search(r"[^0-9\s()+./-]", found):
        return None  # part of a longer name or code
    parts, digits = found.split("."), len(NO_DIGIT.sub("", found))
    fits = {"ip": len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
            "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}
    return (kind, start, end) if fits[kind] else None


def reconciled(spans: list[tuple[int, int, float, str, bool, bool]]) -> list[tuple[str, int, int]]:
    """One set of spans from those of overlapping windows.

    Each comes with its score, its kind and whether it touches the start or the end
    of its window. Those cut at an edge grow together with the spans of the same kind
    that they overlap; then the set without overlaps that scores highest is chosen.
    """
    joined: list[list] = []
    for start, end, score, kind, at_start, at_end in sorted(spans):
        last = next((j for j in reversed(joined[-4:]) if j[3] == kind and start < j[1]), None)
        if last and (last[4] or at_start):
            last[1], last[2], last[4] = max(last[1], end), max(last[2], score), at_end if end >= last[1] else last[4]
        else:
            joined.append([start, end, score, kind, at_end])
    joined.sort(key=lambda j: (j[1], j[0]))
    ends, best = [j[1] for j in joined], [(0.0, None)]
    for n, (start, _, score, _, _) in enumerate(joined):
        before = bisect_right(ends, start, 0, n)
        best.append(max(best[-1], (best[before][0] + score, (n, before)), key=lambda b: b[0]))
    chosen, n = [], len(joined)
    while n:
        if best[n] is best[n - 1]:
            n -= 1
        else:
            place, n = best[n][1]
            chosen.append((joined[place][3], joined[place][0], joined[place][1]))
    return chosen[::-1]


def model_spans(texts: list[str], model: Tagger, at_once: int = 1024) -> list[list[tuple[str, int, int]]]:
    """What the model finds in each text."""
    found: list[list] = [[] for _ in texts]
    places, windows = [], []
    for number, text in enumerate(texts):
        starts, symbols = text_windows(text)
        places += [(number, int(start)) for start in starts]
        windows.append(symbols)
    windows = np.concatenate(windows) if windows else np.zeros((0, WIDTH), np.uint8)
    for first in range(0, len(windows), at_once):
        labels, margin = model.decode(windows[first:first + at_once])
        for row in np.flatnonzero(labels.any(1)):
            (number, start), own = places[first + row], labels[row]
            kind = (own + 1) // 2
            edges = np.flatnonzero(np.r_[True, (kind[1:] != kind[:-1]) | (own[1:] % 2 == 1), True])
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                if kind[a]:
                    found[number].append((start + a, start + b, float(margin[row, a:b].sum()), KINDS[kind[a] - 1], a == 0 and start > 0, b == WIDTH))
    settled = ([trimmed(kind, a, min(b, len(text)), text) for kind, a, b in reconciled(spans)] for text, spans in zip(texts, found))
    return [list(filter(None, spans)) for spans in settled]


def all_spans(texts: list[str | None], model: Tagger) -> list[tuple[list, list]]:
    """For each text: what the patterns find, and this with what the model adds where they found nothing."""
    results: list[tuple[list, list]] = [([], []) for _ in texts]
    busy = [n for n, text in enumerate(texts) if text and TRIGGER.search(text)]
    for n, added in zip(busy, model_spans([texts[n] for n in busy], model)):
        plain = pattern_spans(texts[n])
        taken = sorted((a, b) for _, a, b in plain)
        reach = np.maximum.accumulate([0, *(b for _, b in taken)])  # how far the spans up to each start go
        free = [s for s in added if reach[bisect_right(taken, (s[2] - 1, len(texts[n]) + 1))] <= s[1]]
        results[n] = plain, sorted(plain + free, key=lambda s: (KINDS.index(s[0]), s[1]))
    return results


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """Personal data of each document: doc_id, n_email, n_ip, n_card, n_phone, base_spans and spans.

    The counts and ``base_spans`` cover what the patterns find; ``spans`` adds what
    the model finds elsewhere. A span is kind:start:end in code points, end exclusive;
    spans are ordered by kind and start. A null text counts as empty; repeated rows
    and null ids are read like others; extra columns are ignored; no rows give no rows.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_spans", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part, rows = batch.slice(first, 512), []
                for plain, found in all_spans(part.column("text").to_pylist(), model):
                    kinds = [kind for kind, _, _ in plain]
                    rows.append((*map(kinds.count, KINDS), _joined(plain), _joined(found)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(list(c)) for c in zip(*rows))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents, with a checksum of what the patterns find."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
