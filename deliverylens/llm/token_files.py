"""Binary token files: one flat id array per file and Elias-Fano coded document ends.

A file holds, in this order: a header (``HEADER``), the document ids, the ends
of the documents in the id array, and the token ids, followed by one line feed.
Both ascending lists are Elias-Fano coded: about two bits a document plus the
low bits of each value, instead of eight bytes. A sampled directory over the
upper bits finds the end of any document without decoding the others.

Files are written and read through Spark's own file sources, so any storage
that Spark can reach will do, and a retried task replaces its own files.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.llm.token_ids import encoder
from deliverylens.session import checkpoint_root
from deliverylens.sources.tables import read_table

MAGIC = b"TOKENS01"
#: Mark, number of token ids, documents, documents without an id (they come first), bytes per token id, first id.
HEADER = struct.Struct(">8sQQQQq")


class EliasFano:
    """Ascending non-negative integers; ``select(i)`` reads one, ``all()`` reads them in one go."""

    FIELDS = struct.Struct("<QQQ")
    SAMPLE = 256

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"), ones[::cls.SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        return self.FIELDS.pack(self.count, self.low_bits, len(self.high)) + self.low.tobytes() + \
            self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def read(cls, data: bytes, at: int) -> tuple["EliasFano", int]:
        """The list stored at a position, and the position after it."""
        count, low_bits, high_bytes = cls.FIELDS.unpack_from(data, at)
        parts = []
        at += cls.FIELDS.size
        for kind, size in (("u1", (count * low_bits + 7) // 8), ("u1", high_bytes), ("<u4", -(-count // cls.SAMPLE))):
            parts.append(np.frombuffer(data, kind, size, at))
            at += parts[-1].nbytes
        return cls(count, low_bits, *parts), at

    def _low(self, index: int) -> int:
        first = index * self.low_bits
        last = first + self.low_bits
        return int.from_bytes(self.low[first // 8:(last + 7) // 8].tobytes(), "little") >> first % 8 & (
            (1 << self.low_bits) - 1)

    def select(self, index: int) -> int:
        """The value at an index, from the sample before it and a short scan."""
        sample = int(self.samples[index // self.SAMPLE])
        left, byte = index % self.SAMPLE, sample // 8
        window = int(self.high[byte]) >> sample % 8 << sample % 8
        while left >= (ones := window.bit_count()):
            left -= ones
            byte += 1
            window = int(self.high[byte])
        for _ in range(left):
            window &= window - 1
        place = byte * 8 + (window & -window).bit_length() - 1
        return (place - index << self.low_bits) + self._low(index)

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64)) if self.low_bits else 0
        return (high << self.low_bits) + low


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes):
        mark, self.n_ids, self.n_docs, self.n_without_id, width, self.first_id = HEADER.unpack_from(data)
        if mark != MAGIC:
            raise ValueError("not a token file")
        self.doc_numbers, at = EliasFano.read(data, HEADER.size)
        self.ends, at = EliasFano.read(data, at)
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, at)

    def document(self, index: int) -> np.ndarray:
        return self.ids[self.ends.select(index - 1) if index else 0:self.ends.select(index)]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.n_without_id + (self.doc_numbers.all() + self.first_id).tolist()


def file_bytes(doc_ids: list[int | None], packed: list[bytes], width: int) -> bytes:
    """One token file; ``doc_ids`` ascend, those without an id first."""
    known = [d for d in doc_ids if d is not None]
    first = known[0] if known else 0
    ends = np.cumsum([len(p) // width for p in packed], dtype=np.int64)
    header = HEADER.pack(MAGIC, int(ends[-1]), len(packed), len(packed) - len(known), width, first)
    numbers = np.array([d - first for d in known], np.uint64)
    return b"".join([header, EliasFano.encode(numbers).to_bytes(), EliasFano.encode(ends).to_bytes(), *packed])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, ids_per_file: int = 1 << 22) -> None:
    """Write the ids of all documents, in ascending doc_id order, as token files in a new folder.

    Each document ends with ``end_id``. A null text counts as empty; rows
    without a doc_id come first; rows that repeat a doc_id are all written, by
    the hash of their text. A file ends with the document that reaches
    ``ids_per_file``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(tokenizer_file, end_id)
        width, ids, packed, size = codes.dtype.itemsize, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                packed.append(codes.encode(text.as_py()))
                size += len(packed[-1])
                if size >= ids_per_file * width:
                    yield pa.RecordBatch.from_arrays([pa.array([file_bytes(ids, packed, width)])], ["data"])
                    ids, packed, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([file_bytes(ids, packed, width)])], ["data"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = ordered.mapInArrow(encode, "data binary")
    files.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).withColumn(
        "place", F.struct(*[F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", k).cast("long") for k in (1, 2)]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in enumerate(batch.column("content")):
                stored = TokenFile(content.as_py())
                ends = stored.ends.all()
                starts = np.r_[0, ends[:-1]]
                for low in range(0, len(ends), 4096):
                    part = slice(low, low + 4096)
                    ids = [stored.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("before")[number], len(ids)), pa.array(stored.doc_ids()[part], pa.int64()),
                         pa.array(starts[part]), pa.array((ends - starts)[part]), pa.array(ids)],
                        ["before", "doc_id", "inside", "n_tokens", "ids"])

    # One short row per file, from its header.
    sizes = files.select("path", "place", F.conv(F.hex(F.expr("substring(content, 9, 8)")), 16, 10).cast("long")
                         .alias("n_ids"))
    before = sizes.select("path", F.coalesce(F.sum("n_ids").over(
        Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    read = files.select("path", "content").join(before, "path").select("before", "content").mapInArrow(
        documents, "before long, doc_id long, inside long, n_tokens long, ids binary")
    return read.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and return what they hold, with a checksum of each document's ids."""
    path = os.path.join(checkpoint_root(spark), f"token-files-{uuid.uuid4().hex}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
