"""Distinct sampled segmentations of whole texts into SentencePiece pieces.

All ways to cut a text into pieces form a lattice. The k segmentations drawn
here are the k with the largest log-probability plus Gumbel noise, which makes
them a sample without replacement. A search finds them without listing the
others: the noise of a set of segmentations has a known maximum, so the sets
wait in a queue by that maximum. Taking the best set draws its best member and
splits what is left of it into smaller sets, whose maxima are drawn below it.

No piece spans the start of a word, so the lattice falls apart into words. The
lattices of all words in a group of texts are built together, as arrays, and
all texts of the group are walked at once. Noise is seeded by the document's id
and text, so a repeated run draws the same, however rows are grouped.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import os
import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.tables import read_table

SPACE = "▁"
#: Spaces with the word after them, whole at any length, or a line feed.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Texts are handled in groups of about this many characters; a longer text is a group of its own.
GROUP_CHARS = 1 << 21
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(state: np.ndarray) -> np.ndarray:
    """SplitMix64's output for its states."""
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def uniform(state: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded."""
    return ((mixed(state) >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52


def stream(seed: int, size: int) -> np.ndarray:
    """States of ``size`` independent streams."""
    return np.uint64(seed) + GOLDEN * np.arange(1, size + 1, dtype=np.uint64)


class PieceLattice:
    """Pieces of a vocabulary with a weight each, and the tree of their characters.

    A merge-ranked vocabulary has no probabilities; a piece of rank r gets a
    weight of 1 / (r + 2), as word frequencies follow it. Characters without a
    piece are spelled in bytes and weigh as much as the rarest piece.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=model_file)
        ids = range(self.processor.vocab_size())
        self.bytes_from = self.processor.piece_to_id("<0x00>")
        self.pieces = {self.processor.id_to_piece(i): i for i in ids if not (
            self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i))}
        self.weight = 1 / (np.array([max(0.0, -self.processor.get_score(i)) for i in ids]) + 2)
        self.spelled_weight = 1 / len(ids)
        nodes = {"": 0}
        for piece in self.pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        keys = np.array([nodes[start[:-1]] << 21 | ord(start[-1]) for start in nodes if start])
        order = np.argsort(keys)
        self.keys, self.children = keys[order], order + 1
        self.piece_at = np.array([self.pieces.get(start, -1) for start in nodes])

    def follow(self, node: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tree nodes have a child for a character, and those children."""
        key = node << 21 | char
        slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        has = self.keys[slot] == key
        return has, self.children[slot[has]]


class WordLattices:
    """The lattices of many words.

    Node 0 is the end of every word. The other nodes are the characters, those
    nearest to the end of their word first. The ways on from node n are numbered
    ``first[n]`` up to ``first[n + 1]``; each has the node it leads to, its piece
    (or -1 - character, if that is spelled in bytes) and its share of the
    probability.
    """

    def __init__(self, vocabulary: PieceLattice, words: list[str]):
        self.bytes_from = vocabulary.bytes_from
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
        at = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        number = np.zeros(len(chars) + 1, np.int64)
        number[at] = np.arange(1, len(chars) + 1)
        self.start = number[np.cumsum(sizes) - sizes]

        ways, found, length = np.zeros(len(chars) + 1, np.int64), [], 0
        everywhere = at
        node, tree = np.arange(1, len(chars) + 1), np.zeros(len(chars), np.int64)
        while len(node):
            has, tree = vocabulary.follow(tree, chars[at + length])
            at, node = at[has], node[has]
            length += 1
            piece, more = vocabulary.piece_at[tree], left[at] > length
            ends = np.where(more, number[at + length], 0)
            whole = piece >= 0
            found.append((node[whole], ends[whole], piece[whole], ways[node[whole]]))
            ways[node[whole]] += 1
            if length == 1:
                spelled = everywhere[ways[1:] == 0]
                ends = np.where(left[spelled] > 1, number[spelled + 1], 0)
                found.append((number[spelled], ends, -1 - chars[spelled], ways[number[spelled]]))
                ways[number[spelled]] = 1
            at, node, tree = at[more], node[more], tree[more]

        self.first = np.concatenate([[0], np.cumsum(ways)])
        self.end, self.piece = np.empty((2, self.first[-1]), np.int64)
        for node, ends, piece, rank in found:
            place = self.first[node] + rank
            self.end[place], self.piece[place] = ends, piece
        self._share(vocabulary, np.bincount(left)[1:], ways)

    def _share(self, vocabulary: PieceLattice, nodes_at: np.ndarray, ways: np.ndarray) -> None:
        """Sum the weights of all paths from each node, the last characters first; as logarithms, for long words."""
        weight = np.log(np.where(self.piece < 0, vocabulary.spelled_weight, vocabulary.weight[np.maximum(self.piece, 0)]))
        total, self.share, low = np.zeros(len(ways)), np.empty(len(weight)), 1
        for many in nodes_at:
            high = low + many
            if many:
                part = slice(self.first[low], self.first[high])
                mass, starts = weight[part] + total[self.end[part]], self.first[low:high] - part.start
                most = np.maximum.reduceat(mass, starts)
                mass = np.exp(mass - np.repeat(most, ways[low:high]))
                sums = np.add.reduceat(mass, starts)
                total[low:high] = most + np.log(sums)
                self.share[part] = mass / np.repeat(sums, ways[low:high])
            low = high
        self.sums = np.concatenate([[0.0], np.cumsum(self.share)])

    def walk(self, node: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One path from each node to the end of its word by its probability: the ways in order, and their number per node."""
        steps, count, who = [], np.zeros(len(node), np.int64), np.arange(len(node))
        on = node > 0
        node, state, who = node[on], state[on], who[on]
        while len(node):
            state = state + GOLDEN
            low, high = self.first[node], self.first[node + 1]
            goal = self.sums[low] + uniform(state) * (self.sums[high] - self.sums[low])
            way = high - 1  # the longest piece, mostly the likeliest
            over = np.flatnonzero(self.sums[way] > goal)
            while len(over):
                way[over] -= 1
                over = over[self.sums[way[over]] > goal[over]]
            steps.append((who, way))
            count[who] += 1
            node = self.end[way]
            on = node > 0
            node, state, who = node[on], state[on], who[on]
        path, offset = np.empty(count.sum(), np.int64), np.cumsum(count) - count
        for n, (who, way) in enumerate(steps):
            path[offset[who] + n] = way
        return path, count

    def ids(self, path: np.ndarray) -> np.ndarray:
        """Piece ids along a path."""
        piece = self.piece[path]
        spelled = piece < 0
        if not spelled.any():
            return piece
        chars = -1 - piece[spelled]
        size = np.ones(len(piece), np.int64)
        size[spelled] += (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        text = chars.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        ids = np.repeat(piece, size)
        ids[ids < 0] = self.bytes_from + np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
        return ids


class SegmentationSearch:
    """Draws segmentations of one text in order of their perturbed log-probability.

    A waiting set holds the paths that share ``path[:step]`` and go on from
    there by none of the ways ``barred``.
    """

    def __init__(self, words: np.ndarray, seed: int, count: int):
        self.words, self.noise, self.count = words, random.Random(seed), count
        self.queue: list[tuple] = []
        self.serial = 0
        self.drawn: list[tuple[np.ndarray, float]] = []
        #: Path so far, nodes still to walk from, log-probability and perturbed value of the next segmentation.
        self.begun = np.empty(0, np.int64), words, 0.0, -math.log(-math.log(self.noise.random() or 1e-300))

    def _wait(self, best: float, *members) -> None:
        self.serial += 1
        heapq.heappush(self.queue, (-best, self.serial, *members))

    def begin(self, lattices: WordLattices) -> bool:
        """Take the best set and choose how its best member leaves the shared path; False if none is left."""
        if not self.queue:
            return False
        top, _, path, step, log_prob, barred = heapq.heappop(self.queue)
        node = int(np.searchsorted(lattices.first, path[step], "right")) - 1
        free = [w for w in range(lattices.first[node], lattices.first[node + 1]) if w not in barred]
        shares = lattices.share[free].tolist()
        chosen = self.noise.choices(range(len(free)), shares)[0]
        way, share = free.pop(chosen), shares.pop(chosen)
        if free:
            mass = log_prob + math.log(sum(shares))
            self._wait(float(below(mass, -top, self.noise.random() or 1e-300)), path, step, log_prob, (*barred, way))
        word = np.count_nonzero(lattices.end[path[:step]] == 0)
        ahead = np.concatenate([lattices.end[way:way + 1], self.words[word + 1:]])
        self.begun = np.append(path[:step], way), ahead, log_prob + math.log(share), -top
        return True

    def finish(self, lattices: WordLattices, rest: np.ndarray) -> None:
        """Complete the segmentation; the sets that leave it at one of the new steps join the queue."""
        begun, _, log_prob, best = self.begun
        path = np.concatenate([begun, rest])
        if len(rest):
            share = lattices.share[rest]
            after = log_prob + np.cumsum(np.log(share))
            before = np.concatenate([[log_prob], after[:-1]])
            open_steps = np.flatnonzero(share < 1)
            mass = before[open_steps] + np.log1p(-share[open_steps])
            top = below(mass, best, uniform(stream(self.noise.getrandbits(64), len(mass))))
            # no more sets than segmentations asked for can matter
            wanted = np.argpartition(-top, self.count)[:self.count] if len(top) > self.count else range(len(top))
            for n in wanted:
                step = int(open_steps[n])
                self._wait(float(top[n]), path, len(begun) + step, float(before[step]), (int(rest[step]),))
            log_prob = float(after[-1])
        self.drawn.append((path, log_prob))


def below(log_mass, bound, draw):
    """Largest perturbed log-probability in sets of the given mass, drawn under a bound."""
    return log_mass - np.log(np.exp(np.minimum(log_mass - bound, 700.0)) - np.log(draw))


def sample_texts(vocabulary: PieceLattice, texts: list[str | None], seeds: list[int],
                 count: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, the ids, log-probability and inclusion score of up to ``count`` distinct segmentations."""
    numbers = defaultdict(itertools.count().__next__)
    words = [[numbers[w] for w in WORDS.findall(SPACE + text.replace(" ", SPACE))] if text else [] for text in texts]
    lattices = WordLattices(vocabulary, list(numbers))
    searches = [SegmentationSearch(lattices.start[np.array(w, np.int64)], seed, count) for w, seed in zip(words, seeds)]
    going = searches
    for n in range(count):
        going = [s for s in going if s.begin(lattices)] if n else going
        if not going:
            break
        ahead = [s.begun[1] for s in going]
        states = [mixed(stream(s.noise.getrandbits(64), len(a))) for s, a in zip(going, ahead)]
        path, steps = lattices.walk(np.concatenate(ahead), np.concatenate(states))
        ends = np.concatenate([[0], np.cumsum(steps)])[np.cumsum([0, *map(len, ahead)])]
        for search, start, end in zip(going, ends[:-1], ends[1:]):
            search.finish(lattices, path[start:end])
    results = []
    for search in searches:
        limit = -search.queue[0][0] if search.queue else -math.inf  # the best segmentation left out
        results.append([(lattices.ids(path), log_prob, -math.expm1(-math.exp(min(log_prob - limit, 700.0))))
                        for path, log_prob in search.drawn])
    return results


def sample_text(vocabulary: PieceLattice, text: str | None, seed: int, count: int) -> list[tuple[np.ndarray, float, float]]:
    """Ids, log-probability and inclusion score of up to ``count`` distinct segmentations of one text."""
    return sample_texts(vocabulary, [text], [seed], count)[0]


@functools.lru_cache(maxsize=1)
def piece_lattice(model_file: str) -> PieceLattice:
    """One vocabulary per Python worker, kept between tasks."""
    return PieceLattice(model_file)


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of consecutive rows, about ``GROUP_CHARS`` characters at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= GROUP_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def sample_segmentations(docs: DataFrame, model_file: str, count: int = 2) -> DataFrame:
    """Up to ``count`` distinct segmentations of each text, whole, by decreasing perturbed log-probability.

    Returns doc_id, sample (from 0), log_prob, inclusion (the probability that a
    sample of this size holds the segmentation, given the noise of the first one
    left out) and ids (little-endian unsigned 32-bit). A null or empty text has
    one segmentation, without pieces. Rows that repeat id and text get the same
    samples; extra columns are ignored; an empty input gives no rows.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_lattice(model_file)
        kinds = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.binary()]
        for doc_ids, texts in text_groups(batches):
            seeds = [zlib.crc32(f"{i}:{t}".encode("utf-8", "surrogatepass")) for i, t in zip(doc_ids, texts)]
            rows = [(doc_id, n, log_prob, inclusion, ids.astype("<u4").tobytes())
                    for doc_id, samples in zip(doc_ids, sample_texts(vocabulary, texts, seeds, count))
                    for n, (ids, log_prob, inclusion) in enumerate(samples)]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "sample", "log_prob", "inclusion", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sample, "doc_id long, sample int, log_prob double, inclusion double, ids binary")


def decode_segmentations(samples: DataFrame, model_file: str) -> DataFrame:
    """Replace ``ids`` by the ``text`` that they spell."""
    columns = [c for c in samples.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_lattice(model_file).processor
        for batch in batches:
            texts = processor.decode([np.frombuffer(i, "<u4").tolist() for i in batch.column(len(columns)).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*columns, "text"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in samples.schema if f.name != "ids")
    return samples.select(*columns, "ids").mapInArrow(decode, schema + ", text string")


def run_sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, with a checksum of the ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = sample_segmentations(read_table(spark, folder, "documents"), model)
    return samples.select("doc_id", "sample", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                          F.crc32("ids").alias("ids_crc32"), "log_prob", "inclusion")
