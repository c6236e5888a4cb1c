"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers read the whole text. Where tokens of both end at the same byte,
the text is cut into groups; every token of one side in a group is linked to
every token of the other. Most cuts are easy to find: both vocabularies mark the
space before a word, and an end that both share before two such tokens is an
anchor. Anchors split a text into short windows of token ids, which recur all over
a corpus, so each distinct window is aligned once and looked up afterwards. In a
text whose words stand between single spaces each word is a window, so that only
words not seen before are tokenised, many at a time.

How often two ids are linked is counted over the whole corpus. Texts are handled
in blocks: a block lists its own distinct pairs, the lists are summed up by pair,
and each block gets back the counts of the pairs it asked for. So neither the
texts nor the table of all pairs is sent to every task.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.token_ids import BYTE_NAMES, OTHER_SPACE, ChunkEncoder
from deliverylens.sources.tables import materialise, read_table

ID_BITS = 32  # a pair of ids is one number: the first id in the upper bits
BLOCK_CHARS = 2_000_000
BLOCKS_READ = 8               # blocks are large rows: so many are read into memory at once
MOST_WINDOWS = 250_000
CACHED_WORDS = 50_000
JOINED_WORDS = 500
SECOND = np.uint32(1 << 31)  # marks the ids of the second side
NONE = np.zeros(0, np.uint32)
WIDE_SPACE = re.compile(" [ \t-\r]|[\t-\r] ")


class ByteTokenizer:
    """A byte-level vocabulary of the tokenizers library, applied to a space and the text."""

    def __init__(self, path: str):
        self.encoder = ChunkEncoder(path, cached_chunks=CACHED_WORDS, names_are_text=True)
        vocabulary = self.encoder.tokenizer.get_vocab()
        of_name = {BYTE_NAMES.get(byte, chr(byte)): byte for byte in range(256)}
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for name, number in vocabulary.items():
            self.tokens[number] = bytes(of_name[c] for c in name) if all(c in of_name for c in name) else name.encode()
        self.sizes = np.array([len(t) for t in self.tokens])

    def encode(self, text: str, size: int) -> np.ndarray:
        """The ids of a text of ``size`` bytes; none if they do not spell it.

        Without a normaliser each byte of the text goes into one token, so the length tells.
        """
        ids = np.frombuffer(self.encoder.encode(" " + text), self.encoder.dtype).astype(np.uint32)
        return ids if self.encoder.verbatim and self.sizes[ids].sum() == size + 1 else NONE

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of a space and the words with single spaces between them, some hundred words at a time."""
        parts = (" " + " ".join(words[n:n + JOINED_WORDS]) for n in range(0, len(words), JOINED_WORDS))
        return [self.encoder.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids for part in parts]


class PieceTokenizer:
    """A SentencePiece vocabulary, which puts the space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(n) for n in range(self.model.vocab_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(n) else name.replace("▁", " ").encode()
                       for n, name in enumerate(names)]
        #: No piece of letters goes on after a space, so words can be encoded one by one.
        self.by_word = not any("▁" in name[1:] and name.strip("▁") for name in names)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; none if they do not spell it."""
        return np.array(self._spelled(text, self.model.encode(text, num_threads=1)), np.uint32)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; none for words that they do not spell."""
        return list(map(self._spelled, words, self.model.encode(words, num_threads=1)))

    def _spelled(self, text: str, ids: list[int]) -> list[int]:
        return ids if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode("utf-8", "surrogatepass") else []


class Aligner(dict):
    """Alignments of windows, by their word or by the ids of both sides as bytes; new ones of a block are aligned together."""

    def __init__(self, first_tokens: list[bytes], second_tokens: list[bytes]):
        super().__init__()
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (first_tokens, second_tokens)]
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in (first_tokens, second_tokens)]
        #: Of each window: tokens of both sides, groups and links. A word that its tokens do not spell has none.
        self.counts, self.pair_ends = np.zeros((4, 0), np.int64), np.zeros(1, np.int64)
        self.pairs, self.texts, self.new = np.zeros(0, np.int64), [], []

    def __missing__(self, window: str | bytes) -> int:
        self[window] = number = len(self)
        self.new.append(window)
        return number

    def learn_words(self, byte_side: ByteTokenizer, piece_side: PieceTokenizer) -> None:
        """Tokenise and align the words that came up since the last time."""
        if not self.new:
            return
        first = np.concatenate([np.array(ids, np.int64) for ids in byte_side.encode_words(self.new)])
        found = piece_side.encode_words(self.new)
        second = np.fromiter(itertools.chain.from_iterable(found), np.int64)
        held = np.fromiter(map(len, found), np.int64, len(found))
        of_first = np.cumsum(self.spaced[0][first]) - 1  # a word starts at each space
        spelled = held[of_first] > 0
        self._learn((first[spelled], second), (of_first[spelled], np.repeat(np.arange(len(held)), held)))

    def _learn_windows(self) -> None:
        """Align the windows of ids that came up since the last time."""
        ids = np.frombuffer(b"".join(self.new), np.uint32)
        of_window = np.repeat(np.arange(len(self.new)), [len(w) // 4 for w in self.new])
        second = ids >= SECOND
        self._learn((ids[~second].astype(np.int64), (ids[second] ^ SECOND).astype(np.int64)), (of_window[~second], of_window[second]))

    def _learn(self, sides: tuple[np.ndarray, np.ndarray], of_window: tuple[np.ndarray, np.ndarray]) -> None:
        """Align the new windows, given the ids of both sides and the window of each id."""
        new, self.new = len(self.new), []
        if not len(sides[0]):
            self.texts += [""] * new
            self.counts = np.c_[self.counts, np.zeros((4, new), np.int64)]
            self.pair_ends = np.r_[self.pair_ends, np.repeat(self.pair_ends[-1], new)]
            return
        ends = [np.cumsum(size[side]) for size, side in zip(self.sizes, sides)]
        cuts = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        group, other = (np.searchsorted(cuts, end) for end in ends)
        # Every id of the first side meets all ids of the second in its group.
        starts, held = np.searchsorted(other, np.arange(len(cuts))), np.bincount(other, minlength=len(cuts))
        each = held[group]
        place = np.repeat(starts[group] - (np.cumsum(each) - each), each)
        pairs = np.repeat(sides[0], each) << ID_BITS | sides[1][place + np.arange(len(place))]
        links = np.bincount(of_window[0], each, new).astype(np.int64)
        groups = np.bincount(of_window[0][np.r_[True, group[1:] != group[:-1]]], minlength=new)
        tokens = [np.bincount(of, minlength=new) for of in of_window]
        # Write the ids group by group: one mark follows each, by what comes next.
        order = np.argsort(np.r_[2 * group, 2 * other + 1], kind="stable")
        late = order >= len(group)
        last = np.concatenate(of_window)[order]
        marks = np.where(np.r_[last[1:] != last[:-1], True], 0, np.where(np.r_[late[1:] == late[:-1], True], 1, np.where(late, 3, 2)))
        written = [f"{n}{',|;'[m - 1] if m else ''}" for n, m in zip(np.concatenate(sides)[order].tolist(), marks.tolist())]
        edges = np.r_[0, np.cumsum(tokens[0] + tokens[1])].tolist()
        self.texts += ["".join(written[a:b]) for a, b in zip(edges, edges[1:])]
        self.counts = np.c_[self.counts, np.stack([*tokens, groups, links])]
        self.pairs, self.pair_ends = np.r_[self.pairs, pairs], np.r_[self.pair_ends, self.pair_ends[-1] + np.cumsum(links)]

    def windows(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers, and the byte at which each window starts, for tokens that spell the same bytes."""
        starts = []
        for ids, sizes, spaced in zip((first, second), self.sizes, self.spaced):
            marked = np.flatnonzero(spaced[ids])
            starts.append((marked, (np.cumsum(sizes[ids]) - sizes[ids])[marked]))
        (marked, at), (other_marked, other_at) = starts
        place = np.minimum(np.searchsorted(other_at, at), len(other_at) - 1)
        shared = other_at[place] == at
        edge, other_edge = np.r_[marked[shared], len(first)], np.r_[other_marked[place[shared]], len(second)]
        ids = np.empty(len(first) + len(second), np.uint32)  # window by window, the first side before the second
        ids[np.arange(len(first)) + np.repeat(other_edge[:-1], np.diff(edge))] = first
        ids[np.arange(len(second)) + np.repeat(edge[1:], np.diff(other_edge))] = second | SECOND
        data, edges = ids.tobytes(), (4 * (edge + other_edge)).tolist()
        numbers = np.fromiter((self[data[a:b]] for a, b in zip(edges, edges[1:])), np.int64, len(edges) - 1)
        if self.new:
            self._learn_windows()
        return numbers, at[shared]


@functools.lru_cache(maxsize=1)
def tokenizers(byte_file: str, piece_file: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, loaded once in a Python worker."""
    return ByteTokenizer(byte_file), PieceTokenizer(piece_file)


def _spread(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries that belong to the chosen rows of a ragged table, and how many each row has."""
    sizes = ends[chosen + 1] - ends[chosen]
    offset = np.repeat(ends[chosen] - (np.cumsum(sizes) - sizes), sizes)
    return offset + np.arange(len(offset)), sizes


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats the hash table of ``np.unique`` here."""
    ordered = np.sort(values)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]]


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2^32 in few bytes: their first bytes, then their second ones, and so on, compressed."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def text_windows(aligner: Aligner, byte_side: ByteTokenizer, piece_side: PieceTokenizer, texts: list[str | None]) -> list[np.ndarray]:
    """The numbers of each text's windows; none for a text that has no tokens."""
    found, others = [np.zeros(0, np.int64)] * len(texts), []
    by_word = byte_side.encoder.verbatim and piece_side.by_word
    for n, text in enumerate(texts):
        if text and by_word and not (text[0].isspace() or text[-1].isspace() or WIDE_SPACE.search(text) or OTHER_SPACE.search(text)):
            words = text.split(" ")
            found[n] = np.fromiter(map(aligner.__getitem__, words), np.int64, len(words))
        elif text:
            others.append(n)
    aligner.learn_words(byte_side, piece_side)
    found = [numbers if aligner.counts[0][numbers].all() else numbers[:0] for numbers in found]

    sides = []
    for n in others:
        first = byte_side.encode(texts[n], len(texts[n].encode("utf-8", "surrogatepass")))
        second = piece_side.encode(texts[n]) if len(first) else NONE
        if len(second):
            sides.append((n, first, second))
    if sides:
        numbers, at = aligner.windows(*(np.concatenate(side) for side in list(zip(*sides))[1:]))
        ends = np.cumsum([aligner.sizes[0][first].sum() for _, first, _ in sides])
        for (n, *_), part in zip(sides, np.split(numbers, np.searchsorted(at, ends[:-1]))):
            found[n] = part
    return found


def _block(aligner: Aligner, number: int, ids: list[int | None], windows: list[np.ndarray]) -> pa.RecordBatch:
    """One row for a block of texts: what is known of each text, its windows, and the distinct pairs of the block."""
    texts, used, counts = len(ids), np.concatenate(windows), np.array([len(w) for w in windows], np.int64)
    of_text = np.repeat(np.arange(texts), counts)
    total = lambda values: np.bincount(of_text, values[used], texts).astype(np.int64)
    edges = np.r_[0, np.cumsum(counts)].tolist()
    names, numbers = aligner.texts, used.tolist()
    digests = [hashlib.sha256(";".join([names[n] for n in numbers[a:b]]).encode()).hexdigest() if b > a else ""
               for a, b in zip(edges, edges[1:])]

    distinct, local = _distinct(used), np.zeros(len(aligner) + 1, np.int64)
    local[distinct] = np.arange(len(distinct))
    local = local[used]
    place, spans = _spread(aligner.pair_ends, distinct)
    pairs, local_pairs = np.unique(aligner.pairs[place], return_inverse=True)
    # Texts that hold a pair: count each pair once a text, from the distinct windows of the text.
    in_text = _distinct(of_text * max(len(distinct), 1) + local)
    place, each = _spread(np.r_[0, np.cumsum(spans)], in_text % max(len(distinct), 1))
    held = _distinct(np.repeat(in_text // max(len(distinct), 1), each) * max(len(pairs), 1) + local_pairs[place])
    holders = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))
    columns = {
        "block": pa.array([number], pa.int64()),
        "ids": pa.array([ids], pa.list_(pa.int64())),
        "counts": pa.array([np.stack([*map(total, aligner.counts), counts, np.full(texts, len(distinct))]).tobytes()], pa.binary()),
        "digests": pa.array([digests], pa.list_(pa.string())),
        "windows": pa.array([_packed(local)], pa.binary()),
        "window_pairs": pa.array([_packed(local_pairs)], pa.binary()),
        "spans": pa.array([_packed(spans)], pa.binary()),
        "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "holders": pa.array([holders.astype(np.int64)], pa.list_(pa.int64())),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


BLOCK = ("block long, ids array<long>, counts binary, digests array<string>, windows binary, window_pairs binary, spans binary, "
         "pairs array<long>, holders array<long>")


def align_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """All texts, tokenised and aligned, in blocks of about two million characters."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizers(byte_file, piece_file)
        number = TaskContext.get().partitionId() << 36
        aligner, ids, texts, chars = Aligner(*(side.tokens for side in sides)), [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(key)
                texts.append(text.as_py())
                chars += len(texts[-1] or "") + 100
                if chars >= BLOCK_CHARS:
                    yield _block(aligner, number, ids, text_windows(aligner, *sides, texts))
                    number, ids, texts, chars = number + 1, [], [], 0
                    if len(aligner) > MOST_WINDOWS:
                        aligner = Aligner(*(side.tokens for side in sides))
        if ids:
            yield _block(aligner, number, ids, text_windows(aligner, *sides, texts))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, BLOCK)


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _with_counts(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """Results of the texts of one block, from the corpus-wide counts of its pairs."""
    row = {name: block.column(name)[0] for name in block.column_names}
    order = np.argsort(pairs.column("pair").to_numpy())  # the block lists its pairs in this order
    value = np.stack([pairs.column(name).to_numpy()[order].astype(np.int64) for name in ("best", "total")]
                     ) if len(order) else np.zeros((2, 0), np.int64)
    n_a, n_b, groups, links, held, distinct = np.frombuffer(row["counts"].as_py(), np.int64).reshape(6, -1)
    windows, spans = _unpacked(row["windows"].as_py(), int(held.sum())), _unpacked(row["spans"].as_py(), int(distinct[0]))
    of_window = _unpacked(row["window_pairs"].as_py(), int(spans.sum(dtype=np.int64)))
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(value[:, of_window], 1)], 1)
    ends = np.r_[0, np.cumsum(spans, dtype=np.int64)]
    each = (sums[:, ends[1:]] - sums[:, ends[:-1]])[:, windows]
    sums, ends = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(each, 1)], 1), np.r_[0, np.cumsum(held)]
    best, total = sums[:, ends[1:]] - sums[:, ends[:-1]]
    columns = [row["ids"].values, *(pa.array(c) for c in (n_a, n_b, groups, links, best, total)), row["digests"].values]
    return pa.Table.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, total, best): texts that hold two ids linked, and whether no other pair of the first id has more."""
    totals = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(
        F.sum("x.holders").alias("total")).withColumn("first", F.shiftright("pair", ID_BITS))
    most = totals.groupBy("first").agg(F.max("total").alias("most"))
    return totals.join(most, "first").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token alignment of each text under a byte-level and a SentencePiece vocabulary.

    Returns doc_id, n_a and n_b (tokens of each), n_groups, n_links, n_best (links
    whose pair is held by at least as many texts as any other pair of its first
    id), count_sum (texts that hold the pair, summed over the links) and
    groups_sha256, a checksum of the ids by group.

    A null or empty text, or one that a tokenizer does not spell byte for byte, has
    no tokens: zeros and an empty checksum. Repeated rows count as often as they
    come; null ids are kept; extra columns are ignored; no rows give no rows.
    """
    blocks, _ = materialise(align_blocks(docs, byte_file, piece_file), "token-alignment", BLOCKS_READ)
    asked = blocks.select(F.col("block").alias("asking"), F.explode("pairs").alias("pair")).join(pair_counts(blocks), "pair")
    return blocks.drop("pairs", "holders").groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(_with_counts, ALIGNED)


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents under the two vocabularies in the tokenizer folder."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, folder, "documents"), *files)
