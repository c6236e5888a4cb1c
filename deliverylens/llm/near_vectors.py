"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by pseudo-random rotations (three rounds of random signs and
a fast Hadamard transform); the hash of one rotation is the axis it then lies
closest to, with its sign. Several such hashes name the vector's bucket in one
table. Because a near vector may just miss it, the vector also probes the
buckets that its second-best axes name. Vectors that meet in a bucket are
compared exactly, in double precision.

Equal vectors are compared once. Only entries of buckets where two vectors meet
carry the vectors through a shuffle, and a large bucket is cut into blocks whose
pairs go to different tasks. A pair that meets in several buckets counts in the
first of them. A task returns link counts and a spanning set of links, never all
pairs of a dense bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.components import LocalForest, connected_components
from deliverylens.sources.tables import materialise, read_table

PROBES = ((0,), (1,), (0, 1))  # which of the least certain axes a probe swaps for the second best
ROWS_AT_ONCE = 1 << 15
TABLE_BIT = 57


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    half, shape = 1, rows.shape
    while half < shape[1]:
        pairs = rows.reshape(shape[0], -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(shape)
        half *= 2
    return rows


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Keys of each vector, (rows, tables, 1 + probes): its own bucket first, then those it probes."""
    count, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((count, width), np.float32)
    padded[:, :dims] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(dims).choice(np.array([-1, 1], np.float32), (tables, hashes, 3, width))
    odd = np.random.default_rng(1).integers(1 << 62, 1 << 63, hashes + 1, np.uint64) | np.uint64(1)
    keys = np.zeros((count, tables, 1 + len(PROBES)), np.uint64)
    every = np.arange(count)
    for table in range(tables):
        best, second, lead = (np.zeros((count, hashes), t) for t in (np.uint64, np.uint64, np.float32))
        for k in range(hashes):
            turned = padded
            for s in signs[table, k]:
                turned = hadamard(turned * s) / np.float32(np.sqrt(width))
            size = np.abs(turned)
            for axis, store in ((size.argmax(1), best), (None, second)):
                if axis is None:
                    top = size[every, first].copy()
                    size[every, first] = -1
                    axis = size.argmax(1)
                    lead[:, k] = top - size[every, axis]
                first = axis
                store[:, k] = axis * 2 + (turned[every, axis] < 0)
        doubtful = np.argsort(lead, axis=1, kind="stable")
        for n, swaps in enumerate(((), *PROBES)):
            axes = best.copy()
            for place in swaps:
                if place < hashes:
                    axes[every, doubtful[:, place]] = second[every, doubtful[:, place]]
            mixed = (axes * odd[:hashes]).sum(1, dtype=np.uint64) + (odd[hashes:] * np.uint64(dims))
            mixed ^= mixed >> np.uint64(32)
            keys[:, table, n] = (mixed * odd[0] >> np.uint64(64 - TABLE_BIT)) | np.uint64(table << TABLE_BIT)
    return keys.view(np.int64)


def _hashed(classes: DataFrame, tables: int, hashes: int) -> DataFrame:
    """Add ``keys``, the buckets of each class as packed longs."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("vector").to_pylist()
            keys: list[list[int]] = [[]] * len(raw)
            for size in set(map(len, raw)):
                rows = [n for n, v in enumerate(raw) if len(v) == size]
                vectors = np.frombuffer(b"".join(raw[n] for n in rows), "<f8").reshape(len(rows), -1)
                for n, own in zip(rows, bucket_keys(vectors, tables, hashes).reshape(len(rows), -1).tolist()):
                    keys[n] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "keys"])

    return classes.mapInArrow(apply, "vector binary, copies long, least long, class long, keys array<long>")


def _first_meeting(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Smallest key at which two vectors meet: one's own bucket is the other's own or is probed by it."""
    never = np.iinfo(np.int64).max
    own_one, own_other = one[:, :, :1], other[:, :, :1]
    return np.minimum(np.where(own_one == other, own_one, never).min((1, 2)),
                      np.where(own_other == one, own_other, never).min((1, 2)))


def _links_in_buckets(rows: dict[str, np.ndarray], vectors: np.ndarray, keys: np.ndarray, least_cosine: float):
    """Class, further copies linked to it and a link for each class with one, over buckets sorted by ``part``."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    starts = np.flatnonzero(np.r_[True, rows["part"][1:] != rows["part"][:-1]])
    ends = np.r_[starts[1:], len(unit)]
    left, right = [], []
    for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        side, own = rows["side"][a:b], rows["own"][a:b]
        x, y = np.nonzero(np.triu(unit[a:b] @ unit[a:b].T >= least_cosine, 1))
        fits = (own[x] | own[y]) & ((side[x] != side[y]) | (side[x] == 2))
        x, y = x[fits] + a, y[fits] + a
        if len(x):
            first = _first_meeting(keys[x], keys[y]) == rows["key"][a]
            left.append(x[first])
            right.append(y[first])
    classes, node = np.unique(rows["class"], return_inverse=True)
    if not left:
        return classes[:0], classes[:0], classes[:0]
    x, y = np.concatenate(left), np.concatenate(right)
    links = np.zeros(len(classes), np.int64)
    np.add.at(links, node[x], rows["copies"][y])
    np.add.at(links, node[y], rows["copies"][x])
    forest = LocalForest(len(classes))
    forest.link(node[x], node[y])
    found = np.flatnonzero(links)
    return classes[found], links[found], classes[forest.parent[found]]


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, tables: int = 8, hashes: int = 3,
                 block_rows: int = 1024) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group what is linked.

    Takes vec_id and embedding. Returns (vec_id, n_links, component_id, kept),
    one row per input row: ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id of the group. A vector that is null,
    empty, zero or holds a null or non-finite component links with nothing, and
    so do vectors of different lengths. Equal rows are linked copies. Rows
    without a vec_id take part but are never kept. Extra columns are ignored; an
    empty input gives no rows.

    Each pair found is exact; a pair at cosine 0.95 is found with a probability
    of about 0.999 at 64 dimensions, closer pairs with a higher one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("embedding").to_pylist():
                values = np.array([np.nan if v is None else v for v in vector or []], "<f8")
                size = np.linalg.norm(values) if len(values) else 0.0
                packed.append((values + 0.0).tobytes() if np.isfinite(size) and size > 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    rows, _ = materialise(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(
        "array<double>").alias("embedding")).mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    classes = rows.where("vector is not null").groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least")).withColumn("class", F.monotonically_increasing_id())
    classes, _ = materialise(_hashed(classes, tables, hashes), "vector-classes")

    probes = 1 + len(PROBES)
    entries = classes.select("class", F.posexplode("keys").alias("n", "key")).groupBy("class", "key").agg(
        F.min(F.col("n") % probes).alias("n")).select("class", "key", (F.col("n") == 0).alias("own"))
    met = entries.groupBy("key").agg(F.count("*").alias("size"), F.max("own").alias("owned")).where("size > 1 and owned")
    placed = entries.join(met, "key").withColumn("blocks", F.ceil(F.col("size") / block_rows).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class", "key", "own", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("part"),
        F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
            raw = table.column("vector").to_pylist()
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own = {c: table.column(c).to_numpy()[at] for c in ("class", "key", "own", "part", "side", "copies")}
                values = np.frombuffer(b"".join(raw[n] for n in at), "<f8").reshape(len(at), -1)
                keys = np.array(table.column("keys").take(pa.array(at)).to_pylist(), np.int64).reshape(len(at), -1, probes)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _links_in_buckets(own, values, keys, least_cosine)],
                                                 ["a", "links", "b"])

        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            held.append(batch)
            if sum(map(len, held)) < ROWS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            part = table.column("part").to_numpy()
            done = int(np.searchsorted(part, part[-1]))  # the last bucket may go on in the next batch
            if done:
                yield from result(table.slice(0, done))
            held = table.slice(done).to_batches()
        if held:
            yield from result(pa.Table.from_batches(held))

    carried = placed.join(classes.select("class", "vector", "copies", "keys"), "class")
    found, _ = materialise(carried.repartition("part").sortWithinPartitions("part").mapInArrow(
        search, "a long, links long, b long"), "vector-links")

    linked = found.groupBy("a").agg(F.sum("links").alias("links"))
    member = connected_components(found.select("a", "b"))
    grouped = classes.select("vector", "class", "copies", "least").join(linked, F.col("class") == F.col("a"), "left").join(
        member, F.col("class") == F.col("node"), "left").select(
        "vector", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("root"))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    result = rows.join(grouped.join(named, "root").select("vector", "n_links", "component_id"), "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, folder, "embeddings"))
