"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint holds, bit by bit, the majority over the XXH64 hashes
of its word shingles. Fingerprints that differ in few bits are linked, and the
connected documents form a group.

Finding the links: a fingerprint is cut into one segment more than the bits
that may differ, so two linked fingerprints agree on at least one segment.
Rows are shuffled by (segment, value). Within each such group the fingerprints
are sorted by their rank in Gray order, which puts similar bit patterns side by
side, and a tree is built over them: each upper node keeps the bits that all
fingerprints below it share. The search walks pairs of nodes from the top,
accumulates the differences on the shared bits, and drops whole groups once
these exceed the limit. A pair of nodes whose members can differ in no more
than the limit is linked as a whole. Exact copies count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.components import LocalForest, connected_components
from deliverylens.sources.tables import materialise, read_table

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """Majority bits over the hashes of all shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
    array = np.array(hashes, dtype=">u8")
    set_bits = np.add.reduce(np.unpackbits(array.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fp): one row per document; ``fp`` holds the 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(compute, "doc_id long, text_key long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over fingerprints sorted by (run, Gray rank); the runs are searched against each other.

    Level 0 holds the fingerprints. A node above covers up to FAN_OUT
    neighbours of one run and keeps the AND and the OR of their bits, which
    agree exactly on the bits that all of them share.
    """

    def __init__(self, prints: np.ndarray, runs: np.ndarray):
        self.order = np.lexsort((gray_rank(prints), runs))
        prints, runs = prints[self.order], runs[self.order]
        self.all_set, self.any_set, self.runs, self.first = [prints], [prints], [runs], []
        while len(runs) and (runs[1:] == runs[:-1]).any():
            run_start = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
            place = np.arange(len(runs)) - np.repeat(run_start, np.diff(np.r_[run_start, len(runs)]))
            first = np.flatnonzero(place % FAN_OUT == 0)
            self.all_set.append(np.bitwise_and.reduceat(self.all_set[-1], first))
            self.any_set.append(np.bitwise_or.reduceat(self.any_set[-1], first))
            self.first.append(np.r_[first, len(runs)])
            runs = runs[first]
            self.runs.append(runs)

    def top(self) -> np.ndarray:
        """Run number of each tree's root, in order."""
        return self.runs[-1]

    def links(self, a: np.ndarray, b: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of fingerprints at most ``limit`` bits apart below the given pairs of roots.

        Every linked pair is connected by what is returned, but members of a
        group that is linked as a whole are returned with its first member only.
        """
        waiting = [(len(self.first), a, b)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            all_a, all_b, any_a, any_b = (x[level][y] for x in (self.all_set, self.any_set) for y in (a, b))
            shared = ~((any_a ^ all_a) | (any_b ^ all_b))
            near = np.bitwise_count((all_a ^ all_b) & shared) <= limit
            if not level:
                yield a[near], b[near]
                continue
            whole = near & (np.bitwise_count((any_a | any_b) ^ (all_a & all_b)) <= limit)
            for node in (a[whole], b[whole]):
                if len(node):
                    low, high = self._leaves(level, node)
                    yield self._spread(low, high, self._leaves(level, a[whole])[0])
            a, b = a[near & ~whole], b[near & ~whole]
            if len(a):
                waiting.append((level - 1, *self._children(level, a, b)))

    def _leaves(self, level: int, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = node, node + 1
        for first in reversed(self.first[:level]):
            low, high = first[low], first[high]
        return low, high

    @staticmethod
    def _spread(low: np.ndarray, high: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = high - low
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(low, count) + inside, np.repeat(other, count)

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.first[level - 1]
        wide, high = first[a + 1] - first[a], first[b + 1] - first[b]
        count = wide * high
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        high = np.repeat(high, count)
        left, right = np.repeat(first[a], count) + inside // high, np.repeat(first[b], count) + inside % high
        once = left <= right
        return left[once], right[once]


def _links_of(keys: np.ndarray, sides: np.ndarray, prints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links within each key; with two sides, only between them."""
    _, key = np.unique(keys, return_inverse=True)
    index = GrayIndex(prints, key * 2 + sides)
    roots = index.top()
    two_sided = np.isin(roots >> 1, roots[roots & 1 == 1] >> 1)
    left = np.flatnonzero((roots & 1 == 0) & two_sided)
    right = np.searchsorted(roots, roots[left] + 1)
    alone = np.flatnonzero(~two_sided)
    distinct, node = np.unique(prints[index.order], return_inverse=True)
    forest = LocalForest(len(distinct))
    for a, b in index.links(np.r_[left, alone], np.r_[right, alone], limit):
        forest.link(node[a], node[b])
    moved = np.flatnonzero(forest.parent != np.arange(len(distinct)))
    return distinct[moved], distinct[forest.parent[moved]]


def near_links(prints: DataFrame, max_bits: int, block_rows: int = 8192) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart; ``prints`` holds distinct ``fp``.

    A segment value with more than ``block_rows`` fingerprints is cut into
    blocks, and each pair of its blocks is searched in a task of its own.
    """
    segments = max_bits + 1
    edges = [64 * k // segments for k in range(segments + 1)]
    routed = prints.select("fp", F.posexplode(F.array(*[
        F.shiftrightunsigned(F.shiftleft("fp", 64 - high), 64 - high + low)
        for low, high in zip(edges, edges[1:])])).alias("segment", "value"))
    # At most segments * 2 ** ceil(64 / segments) rows, whatever the input: 40,960 for 4 bits.
    sizes = routed.groupBy("segment", "value").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    placed = routed.join(F.broadcast(sizes.where("blocks > 1")) if segments > 3 else sizes.where("blocks > 1"),
                         ["segment", "value"], "left")
    placed = placed.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = placed.select("fp", F.xxhash64("segment", "value", F.least("own", "other"), F.greatest("own", "other"))
                          .alias("key"), (F.col("own") > F.col("other")).cast("int").alias("side"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(keys, sides, prints):
            a, b = _links_of(keys, sides, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("key", "side", "fp")])
            if sum(len(x[0]) for x in held) < ROWS_AT_ONCE:
                continue
            keys, sides, prints = map(np.concatenate, zip(*held))
            done = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            if done:
                yield result(keys[:done], sides[:done], prints[:done])
            held = [[keys[done:], sides[done:], prints[done:]]]
        if held:
            yield result(*map(np.concatenate, zip(*held)))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others.

    Returns (doc_id, text_key, fp, root, component_id), one row per input row:
    ``root`` is a fingerprint that names the group and ``component_id`` the
    group's smallest doc_id. A null text counts
    as empty: its fingerprint is zero, which is linked like any other. Rows
    with a null doc_id take part and never name a group that has an id;
    repeated rows are returned as often as they come. Extra columns are
    ignored; an empty input gives no rows.
    """
    prints, _ = materialise(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    member = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(member, distinct.fp == member.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    rooted, _ = materialise(rooted, "fingerprint-groups")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", "text_key", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest doc_id stays.

    Rows that repeat both id and text count as one document.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("row"))
    kept = first.select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_key").alias("kept_key"))
    key = max(docs.columns, key=len) + "_key"  # longer than any column, so no column of the documents is lost
    keyed = docs.withColumn(key, F.xxhash64("text"))
    joined = keyed.join(kept, keyed.doc_id.eqNullSafe(kept.kept_id) & (keyed[key] == kept.kept_key), "left_semi")
    return joined.dropDuplicates(["doc_id", key]).select(*docs.columns)


def run_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
