"""Language-model scores from word classes.

A text's probability is the product, over its words, of the probability of the
word's class after the class before it and of the word within its class. The
classes come from exchange clustering: starting from classes by frequency, each
word moves to the class that makes its neighbours in the corpus most likely,
round after round, for as long as the corpus becomes more likely.

Every word that occurs often enough has a class of its own choice, however large
the corpus. The most frequent words, whose number is a parameter, are clustered in
rounds and held in memory. Each of the others chooses its class from the classes of
its neighbours, which are brought together by word, and the choice goes back to the
texts. Only words that are rarer still, or unseen, share the class of their ending.

Texts are kept in blocks, and a block names each of its words outside memory once, so
that what is written and shuffled on the way stays below four times the texts' Parquet files.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.tables import materialise, read_table

END = 0  # unit and class of the mark that closes each text


@dataclass(frozen=True)
class Sizes:
    """What the model holds in memory, and from which count on a word has a class of its own."""

    words: int = 60_000    # held in memory and clustered in rounds; with the endings below 65,536
    endings: int = 1_024   # groups of words that are rare or unseen
    own_count: int = 5     # words outside memory choose a class if they occur so often
    classes: int = 48
    rounds: int = 6

    @property
    def units(self) -> int:
        return 1 + self.words + self.endings


@dataclass(frozen=True)
class Clusters:
    """Classes of the units, of the words outside memory (word, n, class, places), and the likelihood after each round."""

    units: np.ndarray
    others: DataFrame
    likelihoods: list[float]


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(texts: DataFrame, flush_at: int = 1_000_000) -> DataFrame:
    """(word binary, n long) over all texts; tasks add up their own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                               ["word", "n"])
            return found.take(pc.sort_indices(found.column("word")))  # neighbours alike take less space

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(text_words(text.as_py()))
            if len(counts) > flush_at:
                yield rows()
                counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon(dict):
    """Word to unit; a word outside memory gives the unit of its ending."""

    def __init__(self, words: list[bytes], sizes: Sizes):
        super().__init__(zip(words, range(1, len(words) + 1)))
        self.sizes = sizes

    def __missing__(self, word: bytes) -> int:
        return ending_unit(word, self.sizes)


def ending_unit(word: bytes, sizes: Sizes) -> int:
    return 1 + sizes.words + zlib.crc32(word[-2:]) % sizes.endings


def encode_texts(docs: DataFrame, words: list[bytes], sizes: Sizes, most: int = 1 << 21) -> DataFrame:
    """Texts as their units, in blocks of about ``most``; texts held out have blocks of their own.

    units (unsigned 16-bit) has an end mark before each text and after the last.
    others has the block's words outside memory, each once; spelled (unsigned
    32-bit) says which of them stands at each place of such a word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held_out: bool) -> pa.RecordBatch:
            ids, texts, found = waiting.pop(held_out)
            spelled = pa.array(found, pa.binary()).dictionary_encode()
            order = pc.sort_indices(spelled.dictionary)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([held_out]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([b"\0\0" + b"\0\0".join(texts) + b"\0\0"]),
                 pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), spelled.dictionary.take(order)),
                 pa.array([np.argsort(order).astype(np.uint32)[spelled.indices].tobytes()])],
                ["block", "held_out", "docs", "units", "others", "spelled"])

        lexicon, number = Lexicon(shared.value, sizes), TaskContext.get().partitionId() << 36
        waiting: dict[bool, tuple[list, list, list]] = {}
        length = {False: 0, True: 0}
        for batch in batches:
            for doc, held_out, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text"))):
                found, held_out = text_words(text.as_py()), held_out.as_py()
                units = np.fromiter(map(lexicon.__getitem__, found), np.uint16, len(found))
                ids, texts, others = waiting.setdefault(held_out, ([], [], []))
                ids.append(doc.as_py())
                texts.append(units.tobytes())
                others.extend([found[n] for n in np.flatnonzero(units > sizes.words)])
                length[held_out] += len(units) + 1
                if length[held_out] >= most:
                    yield block(held_out)
                    number, length[held_out] = number + 1, 0
        for held_out in list(waiting):
            yield block(held_out)
            number += 1

    return docs.mapInArrow(
        encode, "block long, held_out boolean, docs array<long>, units binary, others array<binary>, spelled binary")


def numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def neighbour_counts(texts: DataFrame, classes: np.ndarray, sizes: Sizes) -> np.ndarray:
    """How often each unit follows and precedes each class: an array (units, 2, classes)."""
    cells = 2 * sizes.classes
    per_block = 65_536 // cells * cells
    blocks = -(-sizes.units * cells // per_block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(blocks * per_block, np.int64)
        for batch in batches:
            for text in batch.column("units"):
                units = numbers(text, np.uint16)
                kinds, cell = classes[units], units.astype(np.int64) * cells
                total += np.bincount(cell[1:] + kinds[:-1], minlength=len(total))
                total += np.bincount(cell[:-1] + (kinds[1:] + sizes.classes), minlength=len(total))
        # Most counts are zero or small: with their bytes apart they take little space.
        apart = total.astype(np.uint32).view(np.uint8).reshape(blocks, per_block, 4).transpose(0, 2, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(
            [pa.compress(b.tobytes(), "zstd", asbytes=True) for b in apart], pa.binary())], ["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*batch.columns):
                apart = np.frombuffer(pa.decompress(counts.as_buffer(), 4 * per_block, "zstd"), np.uint8).reshape(4, per_block)
                sums.setdefault(block.as_py(), np.zeros(per_block, np.int64))[:] += np.ascontiguousarray(apart.T).view(np.uint32)[:, 0]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["block", "counts"])

    merged = texts.select("units").mapInArrow(count, "block int, counts binary").repartition(
        blocks, "block").mapInArrow(merge, "block int, counts binary")
    total = np.zeros((blocks, per_block), np.int64)
    for row in merged.collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.reshape(-1, 2, sizes.classes)[:sizes.units]


def transitions(counts: np.ndarray, classes: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Class bigram counts from the counts of each unit's previous classes; row: before, column: after."""
    after = np.zeros((sizes.classes, sizes.classes))
    np.add.at(after, classes, counts[:, 0])
    return after.T


def smoothed(bigrams: np.ndarray, weight: float = 2.0) -> np.ndarray:
    """Probability of a class after another, drawn towards its overall share."""
    share = (bigrams.sum(0) + 1) / (bigrams.sum() + len(bigrams))
    return (bigrams + weight * share) / (bigrams.sum(1, keepdims=True) + weight)


def likelihood(bigrams: np.ndarray) -> float:
    """Log-likelihood of the corpus under its classes, up to a part that no choice of classes changes."""
    part = lambda n: float((n * np.log(np.maximum(n, 1))).sum())
    return part(bigrams) - part(bigrams.sum(0)) - part(bigrams.sum(1))


def class_gains(bigrams: np.ndarray) -> np.ndarray:
    """What one neighbour adds to the likelihood of a word in each class but the end's.

    One row for each class before the word, then one for each class after it.
    """
    follow = np.log(smoothed(bigrams))
    return np.vstack([follow - np.log(bigrams.sum(0) + 1), follow.T])[:, 1:]


def cluster_units(training: DataFrame, sizes: Sizes) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Classes of all units, counts of class pairs, and the likelihood after each round, which never falls.

    All units move at once, so a round can overshoot; then the classes before it stand.
    """
    classes = (1 + np.arange(sizes.units) % (sizes.classes - 1)).astype(np.uint8)
    classes[0] = END
    kept, values = None, []
    for _ in range(sizes.rounds + 1):
        counts = neighbour_counts(training, classes, sizes)
        bigrams = transitions(counts, classes, sizes)
        value = likelihood(bigrams)
        if kept and value <= values[-1]:
            break
        kept = classes, bigrams
        values.append(value)
        moved = 1 + (counts.reshape(sizes.units, -1) @ class_gains(bigrams)).argmax(1)
        moved[0] = END
        classes = np.where(counts.any((1, 2)), moved, classes).astype(np.uint8)
    return *kept, values


def whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by word, cut so that all rows of a word come together."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if len(rows):
            last = len(rows) - pc.sum(pc.equal(rows.column("word"), rows.column("word")[-1])).as_py()
            if last:
                yield rows.slice(0, last)
            rest = rows.slice(last)
    if rest is not None:
        yield rest


def cluster_others(texts: DataFrame, classes: np.ndarray, bigrams: np.ndarray, sizes: Sizes) -> DataFrame:
    """(word, n, class, places) of the words outside memory, each in the class that suits the classes of its neighbours best.

    Only texts that are not held out count; places are those in all texts: the block and the word's number there.
    """
    gains = class_gains(bigrams)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held_out, text, others, spelled in zip(*batch.columns):
                units, spelled, words = numbers(text, np.uint16), numbers(spelled, np.uint32), others.values
                at, kinds = np.flatnonzero(units > sizes.words), classes[units]
                pair = kinds[at - 1].astype(np.int16) * sizes.classes + kinds[at + 1]
                if held_out.as_py():
                    pair, spelled = pair[:0], spelled[:0]
                ends = np.append(0, 2 * np.bincount(spelled, minlength=len(words)).cumsum()).astype(np.int32)
                pairs = pair[np.argsort(spelled, kind="stable")].astype(np.int16)
                yield pa.RecordBatch.from_arrays(
                    [words, pa.array(np.full(len(words), block.as_py())), pa.array(np.arange(len(words), dtype=np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(pairs)])],
                    ["word", "block", "number", "pairs"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_words(batches):
            rows = rows.combine_chunks()
            column = lambda name: rows.column(name).chunk(0)
            words = column("word").dictionary_encode()
            row, size = words.indices.to_numpy(), len(words.dictionary)
            word = np.repeat(row, pc.binary_length(column("pairs")).to_numpy() // 2).astype(np.int64)
            pair = np.frombuffer(b"".join(column("pairs").to_pylist()), np.int16)
            cells = np.concatenate([pair // sizes.classes, sizes.classes + pair % sizes.classes])
            counts = np.bincount(np.tile(word, 2) * (2 * sizes.classes) + cells, minlength=size * 2 * sizes.classes)
            total = np.bincount(word, minlength=size)
            ending = classes[[ending_unit(w, sizes) for w in words.dictionary.to_pylist()]]
            own = np.where(total >= sizes.own_count, 1 + (counts.reshape(size, -1) @ gains).argmax(1), ending)
            starts = np.append(0, np.bincount(row, minlength=size).cumsum()).astype(np.int32)
            places = pa.StructArray.from_arrays([column("block"), column("number")], ["block", "number"])
            yield pa.RecordBatch.from_arrays(
                [words.dictionary, pa.array(total), pa.array(own, pa.int16()), pa.ListArray.from_arrays(pa.array(starts), places)],
                ["word", "n", "class", "places"]).filter(pa.array(total > 0))

    return texts.select("block", "held_out", "units", "others", "spelled").mapInArrow(
        neighbours, "word binary, block long, number int, pairs binary").repartition("word").sortWithinPartitions("word").mapInArrow(
        choose, "word binary, n long, class short, places array<struct<block: long, number: int>>")


def frequent_words(vocabulary: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``most`` words with their counts, from the highest count down, without a sort of all words."""
    step = F.floor(F.log2("n") * 64)
    size, least = 0, None
    for row in vocabulary.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # 64 steps a doubling
        size += row["count"]
        if size > most:
            break
        least = row.step
    found = vocabulary.where(F.lit(False) if least is None else step >= least).toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")])
    return found.column("word").to_pylist(), found.column("n").to_numpy()


def class_paths(texts: DataFrame, clusters: Clusters, counts: np.ndarray, sizes: Sizes) -> DataFrame:
    """Blocks of texts as the classes of their words, with each text's number of known words and their part of the score."""
    classes = clusters.units
    logs = np.zeros(sizes.units)
    logs[1:len(counts) + 1] = np.log10(counts + 1.0)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the words in memory give; the others have the class of their ending and are marked."""
        for batch in batches:
            for n, text in enumerate(batch.column("units")):
                units = numbers(text, np.uint16)
                first, other = np.flatnonzero(units == END)[:-1], units > sizes.words
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(n, 1) for c in ("block", "held_out", "docs", "spelled")),
                     pa.array([np.add.reduceat((units != END) & ~other, first, dtype=np.int64)]),
                     pa.array([np.add.reduceat(logs[units], first)]),
                     pa.array([classes[units].tobytes()]), pa.array([np.packbits(other).tobytes()])],
                    ["block", "held_out", "docs", "spelled", "known", "logs", "path", "marks"])

    def follow(block: pa.Table, found: pa.Table) -> pa.Table:
        """Put in what was found on the words outside memory."""
        row = block.to_pylist()[0]
        path, spelled = np.frombuffer(row["path"], np.uint8).copy(), np.frombuffer(row["spelled"], np.uint32)
        n, own = np.zeros(spelled.max(initial=0) + 1, np.int64), np.zeros(spelled.max(initial=0) + 1, np.uint8)
        n[found.column("number").to_numpy()], own[found.column("number").to_numpy()] = (found.column(c).to_numpy() for c in ("n", "class"))
        seen = n[spelled] > 0
        at, spelled = np.flatnonzero(np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=len(path)))[seen], spelled[seen]
        path[at] = own[spelled]
        text = np.searchsorted(np.flatnonzero(path == END), at) - 1
        known = row["known"] + np.bincount(text, minlength=len(row["docs"]))
        total = row["logs"] + np.bincount(text, np.log10(n[spelled] + 1.0), len(row["docs"]))
        return pa.table([block.column("held_out"), block.column("docs"), pa.array([known]), pa.array([total]), pa.array([path.tobytes()])],
                        ["held_out", "docs", "known", "logs", "path"])

    found = clusters.others.select("n", "class", F.explode("places").alias("place")).select("place.block", "place.number", "n", "class")
    started = texts.select("block", "held_out", "docs", "units", "spelled").mapInArrow(
        start, "block long, held_out boolean, docs array<long>, spelled binary, known array<long>, logs array<double>, path binary, marks binary")
    return started.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        follow, "held_out boolean, docs array<long>, known array<long>, logs array<double>, path binary")


def path_transitions(paths: DataFrame, sizes: Sizes) -> np.ndarray:
    """Counts of class pairs over all texts; row: before, column: after."""
    cells = sizes.classes ** 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for path in batch.column("path"):
                kinds = numbers(path, np.uint8).astype(np.int64)
                total += np.bincount(kinds[:-1] * sizes.classes + kinds[1:], minlength=cells)
        yield pa.RecordBatch.from_arrays([pa.array(range(cells), pa.int32()), pa.array(total)], ["cell", "n"])

    total = np.zeros(cells)
    for row in paths.select("path").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[row.cell] = row.n
    return total.reshape(sizes.classes, sizes.classes)


def cluster_words(texts: DataFrame, sizes: Sizes) -> Clusters:
    """Choose the classes of all words of encoded texts by those that are not held out."""
    classes, bigrams, values = cluster_units(texts.where("not held_out"), sizes)
    others, _ = materialise(cluster_others(texts, classes, bigrams, sizes), "word-classes", codec="zstd")
    return Clusters(classes, others, values)


def score_texts(docs: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """Score all texts by a class model of those not held out.

    A document is held out if crc32 of its doc_id as text leaves 2 when divided
    by 7. Words are lower-cased (A-Z) and separated by white space; an end mark
    follows. Returns doc_id, held_out, n_tokens and n_known (tokens seen in
    training), train_tokens, base_score (log10 by add-one unigrams) and score
    (log10 by the class model). A null text counts as empty; a document without
    a doc_id is trained on; repeated rows count as often as they come; extra
    columns are ignored; an empty input gives no rows.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    vocabulary, _ = materialise(count_words(keyed.where("not held_out")), "word-counts", codec="zstd")
    words, counts = frequent_words(vocabulary, sizes.words)
    texts, _ = materialise(encode_texts(keyed, words, sizes), "encoded-texts", rows_at_once=1, codec="zstd")
    clusters = cluster_words(texts, sizes)
    paths, _ = materialise(class_paths(texts, clusters, counts, sizes), "class-paths", rows_at_once=1, codec="zstd")
    bigrams = path_transitions(paths.where("not held_out"), sizes)

    # Distinct words of each class; the end mark is a word of its own class.
    ends = int(bigrams[:, END].sum())
    kinds = np.bincount(clusters.units[1:len(words) + 1], minlength=sizes.classes)
    kinds[END] = min(ends, 1)
    for row in clusters.others.groupBy("class").count().collect():
        kinds[row["class"]] += row["count"]
    step = np.log10(smoothed(bigrams)) - np.log10(bigrams.sum(0) + kinds + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held_out, ids, known, logs, path in zip(*batch.columns):
                kinds = numbers(path, np.uint8)
                ends = np.flatnonzero(kinds == END)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.full(len(ids), held_out.as_py())), known.values, logs.values, pa.array(np.diff(ends)),
                     pa.array(np.add.reduceat(step[kinds[:-1], kinds[1:]], ends[:-1]))],
                    ["doc_id", "held_out", "known", "logs", "n_tokens", "moves"])

    everything = int(bigrams.sum())
    size = everything + int(kinds.sum()) + 1
    logs = F.col("logs") + float(np.log10(ends + 1))
    return paths.mapInArrow(score, "doc_id long, held_out boolean, known long, logs double, n_tokens long, moves double").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + min(ends, 1)).alias("n_known"),
        F.lit(everything).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(size))).alias("base_score"), (logs + F.col("moves")).alias("score"))


def run_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, folder, "documents"))
