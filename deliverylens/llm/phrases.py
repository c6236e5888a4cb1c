"""Phrases: two or three words that stand together far more often than apart.

Most word sequences of a corpus are rare, so counting all of them would move the
whole corpus about. Two passes avoid that. The first cuts the space of hashed
sequences into ranges and keeps a Misra-Gries summary of each: tasks summarise
their texts, and the summaries of a range are merged. A range's capacity exceeds
its number of occurrences divided by the threshold, so every sequence that
reaches the threshold survives. The survivors set bits in a filter of bounded
size. The second pass counts exactly, by their words, the sequences that hit the
filter; a false hit costs a row and changes no result.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.sources.tables import materialise, read_table

LONGEST = 3
BREAK = b"\xff"  # never part of UTF-8
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CUT_PIECES = bytes.maketrans(PIECE_ENDS, BREAK * len(PIECE_ENDS))
CELL_BITS = 12      # occurrences are counted for so many equal parts of the hash space
RANGE_SIZE = 1 << 25  # occurrences that one summary covers, about
MOST_FILTER_BITS = 28


class Vocabulary(dict):
    """Numbers words as they come, with a hash of each; 0 stands for a break between pieces."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.words, self.hashes = [BREAK], array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def word_numbers(text: str | None, vocabulary: Vocabulary, step: int = 1 << 23) -> Iterator[np.ndarray]:
    """The words of a text as numbers, in parts, with a break after each piece."""
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(CUT_PIECES).replace(b"\t", b" ")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + step) if start + step < len(data) else -1
        end = len(data) if end < 0 else end
        words = data[start:end].replace(BREAK, b" \xff ").split()
        yield np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
        start = end
    yield np.zeros(1, np.int32)


def word_blocks(batches: Iterator[pa.RecordBatch], words: int = 1 << 22) -> Iterator[tuple[Vocabulary, dict[str, np.ndarray]]]:
    """Word numbers by language, about ``words`` at a time; texts are never cut."""
    vocabulary, texts, size = Vocabulary(), defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in word_numbers(text.as_py(), vocabulary):
                texts[lang].append(part)
                size += len(part)
            if size >= words:
                yield vocabulary, {lang: np.concatenate(parts) for lang, parts in texts.items()}
                vocabulary, texts, size = Vocabulary(), defaultdict(list), 0
    if size:
        yield vocabulary, {lang: np.concatenate(parts) for lang, parts in texts.items()}


def _mixed(x: np.ndarray) -> np.ndarray:
    for factor in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(vocabulary: Vocabulary, numbers: np.ndarray, lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where sequences of one, two and three words start, and their hashes."""
    own = np.frombuffer(vocabulary.hashes, np.uint64)[numbers] ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    whole, hashes = numbers != 0, _mixed(own)
    for size in range(1, LONGEST + 1):
        if size > 1:
            whole = whole[:-1] & (numbers[size - 1:] != 0)
            hashes = _mixed(hashes[:-1] * np.uint64(2 * size + 1) + own[size - 1:])
        starts = np.flatnonzero(whole)
        yield starts, hashes[starts]


def occurrence_counts(texts: DataFrame) -> DataFrame:
    """(lang, cell, n): words of each language (cell -1), and word sequences of each part of the hash space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cells = defaultdict(int), np.zeros(1 << CELL_BITS, np.int64)
        for vocabulary, block in word_blocks(batches):
            for lang, numbers in block.items():
                words[lang] += int((numbers != 0).sum())
                for _, hashes in sequence_hashes(vocabulary, numbers, lang):
                    cells += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*words, *[None] * len(used)], pa.string()), pa.array([*[-1] * len(words), *used], pa.int32()),
             pa.array([*words.values(), *cells[used]], pa.int64())], ["lang", "cell", "n"])

    return texts.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


@dataclass
class Summary:
    """Misra-Gries counters of hashed sequences.

    After each reduction at most ``capacity`` counters are left. What was taken
    off all of them adds up to ``deducted``, so a sequence occurred at most
    ``deducted`` times more often than its counter says.
    """

    capacity: int
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    deducted: int = 0

    def add(self, keys: np.ndarray, counts: np.ndarray, deducted: int = 0) -> None:
        """Merge with the counters of another summary."""
        keys, counts = np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.deducted += deducted
        over = len(self.keys) - self.capacity
        if over > 0:
            cut = int(np.partition(self.counts, over - 1)[over - 1])
            kept = self.counts > cut
            self.keys, self.counts, self.deducted = self.keys[kept], self.counts[kept] - cut, self.deducted + cut

    def survivors(self, least: int) -> np.ndarray:
        """All sequences that can have occurred ``least`` times."""
        return self.keys[self.counts + self.deducted >= least]


def frequent_filter(texts: DataFrame, cells: np.ndarray, least: int) -> np.ndarray:
    """A bit for each part of the hash space that holds a sequence which can occur ``least`` times."""
    spark, total = texts.sparkSession, int(cells.sum())
    bits = min(MOST_FILTER_BITS, max(16, int(total // least).bit_length() + 1))
    range_bits = min(CELL_BITS, max(5, (total // RANGE_SIZE).bit_length()))
    capacities = cells.reshape(1 << range_bits, -1).sum(1) // least + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vocabulary, block in word_blocks(batches):
            hashes = np.sort(np.concatenate([h for lang, numbers in block.items()
                                             for _, h in sequence_hashes(vocabulary, numbers, lang)]))
            edges = np.searchsorted(hashes >> np.uint64(64 - range_bits), np.arange(len(capacities) + 1, dtype=np.uint64))
            rows = []
            for number, (start, end) in enumerate(zip(edges, edges[1:])):
                if start < end:
                    own = Summary(int(capacities[number]))
                    own.add(hashes[start:end], np.ones(end - start, np.int64))
                    once = own.counts == 1  # most are, and need no counter in the file
                    rows.append((number, own.keys[once].tobytes(), own.keys[~once].tobytes(), own.counts[~once].tobytes(),
                                 own.deducted))
            if rows:
                part, *summaries = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *map(pa.array, summaries)],
                                                 ["part", "once", "more", "counts", "deducted"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, Summary] = {}
        waiting: dict[int, list] = defaultdict(list)

        def settle(number: int) -> None:
            keys, counts, deducted = zip(*waiting.pop(number))
            summary = merged.setdefault(number, Summary(int(capacities[number])))
            summary.add(np.concatenate(keys), np.concatenate(counts), sum(deducted))

        for batch in batches:
            for number, once, more, counts, deducted in zip(*(c.to_pylist() for c in batch.columns)):
                keys = np.frombuffer(once + more, np.uint64)
                waiting[number].append((keys, np.r_[np.ones(len(once) // 8, np.int64), np.frombuffer(counts, np.int64)], deducted))
                if sum(len(keys) for keys, _, _ in waiting[number]) > max(1 << 20, capacities[number]):
                    settle(number)
        for number in list(waiting):
            settle(number)
        places = [np.unique(s.survivors(least) >> np.uint64(64 - bits)).astype(np.uint32) for s in merged.values()]
        yield pa.RecordBatch.from_arrays([pa.array([_bit_slice(p, n, bits - range_bits) for n, p in zip(merged, places)], pa.binary()),
                                          pa.array(list(merged), pa.int32())], ["bits", "part"])

    found = texts.mapInArrow(summarise, "part int, once binary, more binary, counts binary, deducted long").repartitionById(
        len(capacities), F.col("part")).mapInArrow(merge, "bits binary, part int")
    size = 1 << (bits - range_bits - 3)
    table = np.zeros(1 << (bits - 3), np.uint8)
    for row in found.toLocalIterator():
        table[row.part * size:(row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return table


def _bit_slice(places: np.ndarray, part: int, bits: int) -> bytes:
    flags = np.zeros(1 << bits, bool)
    flags[places - (part << bits)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def count_sequences(texts: DataFrame, table: np.ndarray, least: int) -> DataFrame:
    """(lang, phrase, size, n): exact counts of the sequences that occur at least ``least`` times."""
    shared, shift = texts.sparkSession.sparkContext.broadcast(table), 64 - (len(table).bit_length() - 1 + 3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for vocabulary, block in word_blocks(batches):
            for lang, numbers in block.items():
                for size, (starts, hashes) in enumerate(sequence_hashes(vocabulary, numbers, lang), 1):
                    place = hashes >> np.uint64(shift)
                    hit = table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                    at = starts[hit.astype(bool)]
                    key = numbers[at].astype(np.int64)
                    for k in range(1, size):  # equal keys mean equal words: no hash decides what is counted together
                        key = (np.unique(key, return_inverse=True)[1] if k > 1 else key) << 32 | numbers[at + k]
                    _, first, counts = np.unique(key, return_index=True, return_counts=True)
                    words = [[vocabulary.words[n] for n in numbers[at[first] + k]] for k in range(size)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(first), pa.string()), pa.array(list(map(b" ".join, zip(*words))), pa.binary()),
                         pa.array(np.full(len(first), size, np.int32)), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])

    return texts.mapInArrow(count, "lang string, phrase binary, size int, n long").groupBy("lang", "phrase", "size").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).withColumn("phrase", F.col("phrase").cast("string"))


def find_phrases(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by the strength of their weakest cut.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and
    these into words at spaces and tabs. A phrase of two or three words that occurs
    a >= ``least`` times is cut after each of its words but the last; with l and r
    occurrences of both sides, the cut scores floor(1000000 * a * a / (l * r)), and
    the lowest counts (of equal ones that of the shorter left side). A phrase goes
    if a longer one that holds it has at least ``covered`` percent of its
    occurrences. Returns lang, rank, phrase, a, l, r, n (words of the language) and
    score, ordered within a language by score, then a, then phrase.

    A null lang counts as ``und``, a null text as empty; repeated rows count as
    often as they come; extra columns are ignored; an empty input gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    sums, _ = materialise(occurrence_counts(texts), "word-occurrences")
    cells = np.zeros(1 << CELL_BITS, np.int64)
    for row in sums.where("cell >= 0").collect():
        cells[row.cell] = row.n
    counts, _ = materialise(count_sequences(texts, frequent_filter(texts, cells, least), least), "sequence-counts")

    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    inner = phrases.where("size = 3").select("lang", "a", F.explode(F.array(
        *(F.array_join(F.slice("words", at, 2), " ") for at in (1, 2)))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    def part(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_words"), F.col("n").alias(name))

    cuts = free.select("lang", "phrase", "a", "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("l_words"),
        F.array_join(F.expr("slice(words, k + 1, size - k)"), " ").alias("r_words"))
    whole = "cast({} as decimal(15, 0))".format  # products of counts pass 64 bits
    score = F.expr(f"({whole('a')} * {whole('a')} * 1000000) div ({whole('l')} * {whole('r')})")
    scored = cuts.join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"]).select(
        "lang", "phrase", "a", "k", "l", "r", score.alias("score"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sums.where("cell = -1").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language, from all documents."""
    return find_phrases(read_table(spark, folder, "documents"))
