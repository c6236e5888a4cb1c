"""Packing of tokenised documents into training sequences by the sum-of-squares rule.

Each task packs the documents it reads. Whole windows are cut off a long
document first. What is left of it goes, uncut, into one of the open windows:
with n(f) open windows filled to level f, it takes the level that makes the sum
of n(f)^2 smallest. That keeps all levels in supply, so a window that fits
exactly is nearly always there. A level array holds the counts, and each level
has a stack of its windows.

Windows still open at the end (or once ``max_open`` are) are closed by moving
the contents of the emptiest into the gaps of the fullest, cutting documents
where needed. The one window that then remains is cut into lengths that are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.token_ids import encoder
from deliverylens.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class SumOfSquaresPacker:
    """Places items of 1 to ``size`` ids; ``closed`` collects pieces of finished sequences.

    A piece is [doc_id, start, ids, doc_tokens]; a finished sequence is a list of pieces.
    """

    def __init__(self, size: int, max_open: int = 4096):
        self.size, self.max_open, self.open = size, max_open, 0
        self.count = np.zeros(size + 1, np.int64)  # open windows by fill level; a full one is closed at once
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]
        self.closed: list[list] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total = len(ids)
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self.closed.append([[doc_id, start, ids[start:start + self.size], total]])
        if whole < total:
            self._place([doc_id, whole, ids[whole:], total])

    def _place(self, piece: list) -> None:
        length = len(piece[2])
        # Change of the sum of squares, halved: level f loses a window and level f + length gains one.
        change = self.count[length:] - self.count[:self.size + 1 - length] + 1
        change[0] = self.count[length]      # a new window only adds one
        change[-1] = -self.count[self.size - length]  # a full window leaves the count
        change[1:][self.count[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())  # ties: the fullest
        if level:
            window = self.windows[level].pop()
            self.count[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        if level + length == self.size:
            self.closed.append(window)
            return
        self.windows[level + length].append(window)
        self.count[level + length] += 1
        self.open += 1
        if self.open >= self.max_open:
            self.close()

    def close(self) -> None:
        """Fill the gaps of the fullest open windows from the emptiest ones and finish all."""
        waiting = [window for level in self.windows for window in level]  # emptiest first
        fills = [level for level, windows in enumerate(self.windows) for _ in windows]
        low, high = 0, len(waiting) - 1
        while low < high:
            gap = self.size - fills[high]
            while gap and low < high:
                doc_id, start, ids, total = waiting[low].pop()
                cut = max(0, len(ids) - gap)  # the end of the piece moves
                waiting[high].append([doc_id, start + cut, ids[cut:], total])
                if cut:
                    waiting[low].append([doc_id, start, ids[:cut], total])
                gap -= len(ids) - cut
                fills[low] -= len(ids) - cut
                low += not waiting[low]
            if not gap:
                self.closed.append(waiting[high])
                high -= 1
            else:
                break
        if low == high:
            self._close_last(waiting[high])
        self.count[:] = 0
        self.windows = [[] for _ in range(self.size + 1)]
        self.open = 0

    def _close_last(self, window: list[list]) -> None:
        left = sum(len(piece[2]) for piece in window)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            part = []
            while room:
                doc_id, start, ids, total = window.pop()
                part.append([doc_id, start, ids[:room], total])
                if len(ids) > room:
                    window.append([doc_id, start + room, ids[room:], total])
                room -= min(room, len(ids))
            self.closed.append(part)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` ids.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset in that sequence, and the ids as
    little-endian unsigned 32-bit integers. Each id of each document, the
    closing ``end_id`` included, is in exactly one piece. A null text counts as
    empty and gives the closing id alone; repeated rows and rows with a null
    doc_id are packed like others; extra columns are ignored; an empty input
    gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, packer = encoder(tokenizer_file, end_id), SumOfSquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 40

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in packer.closed:
                offset = 0
                for doc_id, start, ids, total in window:
                    rows.append((doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 1
            packer.closed = []
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                                               "ids"])

        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    packer.add(doc_id, np.frombuffer(codes.encode(text), codes.dtype))
                yield finished()
        packer.close()
        yield finished()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of 2048-id sequences with a checksum in place of the ids."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def run_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences packed from all documents, one row per piece."""
    return packed_pieces(read_table(spark, folder, "documents"))
