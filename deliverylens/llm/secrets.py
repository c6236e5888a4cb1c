"""Secrets in texts, also behind layers of encoding.

The text itself is the first layer. A worklist unwraps what a layer holds in
URL escapes, Unicode escapes or base64 (with gzip or zlib data inside), scans
each decoded layer for the same patterns and unwraps it in turn, until nothing
new comes out. Only one chain of layers, each inside the one before, is in memory
at a time, and compressed data is read in windows. Every layer maps its characters to the text it came from, so a
finding is reported where its encoded form stands in the original text.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: The shortest secret, 16 characters, takes 22 characters of base64.
SHORTEST = 22
DIGIT, BREAK = "[A-Za-z0-9+/_-]", r"[\x20\t]*\r?\n[\x20\t]*"
#: Digits that may go on over line breaks; a short run counts only with a further line.
BASE64 = re.compile(f"(?<!{DIGIT})(?:{DIGIT}{{{SHORTEST},}}+|{DIGIT}++(?={BREAK}{DIGIT}))(?:{BREAK}{DIGIT}++)*+={{0,2}}")
NO_DIGIT = re.compile(r"[^A-Za-z0-9+/_-]+")
#: Starts of gzip data and of zlib data with the usual window.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
URL_UNIT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_UNIT = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
ESCAPED_BYTE = 3  # characters for each byte, in %41 as in \u0041
#: Decompressed data is scanned in windows of this many bytes, which overlap. A run of encoded text that
#: reaches the end of a window starts the next one, unless it is longer than a window itself.
WINDOW, OVERLAP = 1 << 22, 1 << 12
ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\ \t\r\n"


@dataclass
class Layer:
    """Decoded text; ``original`` gives the span of the original text that some of its characters stand for."""

    text: str
    original: Callable[[int, int], tuple[int, int]] = lambda start, end: (start, end)


def plain_findings(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret that stands in the text as it is."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _unescaped(layer: Layer, unit: re.Pattern, mark: str, codec: str, errors: str) -> Layer | None:
    """The whole text with each run of escapes replaced by its characters; None without escapes."""
    parts, starts, places, at, size = [], [], [], 0, 0

    def add(part: str, place: int, escaped: bool) -> None:
        nonlocal size
        parts.append(part)
        starts.append(size)
        places.append((place, escaped))
        size += len(part)

    for match in unit.finditer(layer.text):
        add(layer.text[at:match.start()], at, False)
        add(bytes.fromhex(match[0].replace(mark, "")).decode(codec, errors), match.start(), True)
        at = match.end()
    if not at:
        return None
    add(layer.text[at:], at, False)

    def edge(char: int, after: int) -> int:
        """Where a character starts, or where it ends if ``after`` is 1."""
        n = bisect_right(starts, char) - 1
        (place, escaped), before = places[n], char - starts[n] + after
        return place + (ESCAPED_BYTE * len(parts[n][:before].encode(codec, errors)) if escaped else before)

    return Layer("".join(parts), lambda start, end: layer.original(edge(start, 0), edge(end - 1, 1)))


def _inflated(data: bytes | memoryview) -> Iterator[str]:
    """Windows of the decompressed data; what follows a fault in the data is left out."""
    stream, tail = zlib.decompressobj(47), b""  # 47: gzip or zlib, by its header
    try:
        while data and not stream.eof:
            piece = stream.decompress(data, WINDOW)
            data = stream.unconsumed_tail
            window = tail + piece
            yield window.decode("utf-8", "replace")
            start = min(len(window.rstrip(ENCODED)), len(window) - OVERLAP)
            tail = window[max(start, len(window) - WINDOW, 0):]
    except zlib.error:
        return


def _from_base64(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """What the digits hold from each of the four places where a group of them can start."""
    run = match[0].rstrip("=")
    digits = NO_DIGIT.sub("", run)
    if len(digits) < SHORTEST:
        return
    places = range(match.start(), match.start() + len(run))
    if len(digits) < len(run):
        gaps = [match.start(), *(edge + match.start() for gap in NO_DIGIT.finditer(run) for edge in gap.span()), places.stop]
        places = np.concatenate([np.arange(start, end) for start, end in zip(gaps[::2], gaps[1::2])])
    digits = digits.translate({45: 43, 95: 47})
    for first in range(4):
        yield from _decoded(layer, digits[first:], places[first:], match.end())


def _decoded(layer: Layer, digits: str, places: Sequence[int], end: int) -> Iterator[Layer]:
    """The bytes of base64 digits as text, and what is compressed in them; ``places`` has each digit's in the layer."""
    digits = digits[:len(digits) - (len(digits) % 4 == 1)]
    data = binascii.a2b_base64(digits + "=" * (-len(digits) % 4))
    text = data.decode("utf-8", "surrogateescape")  # keeps each faulty byte as one character

    def original(start: int, end: int) -> tuple[int, int]:
        before, upto = (len(text[:n].encode("utf-8", "surrogateescape")) for n in (start, end))
        return layer.original(int(places[before * 4 // 3]), int(places[-(-upto * 4 // 3) - 1]) + 1)

    yield Layer(text, original)
    for header in COMPRESSED.finditer(data):
        where = layer.original(int(places[header.start() * 4 // 3]), end)
        yield from (Layer(text, lambda start, end, where=where: where) for text in _inflated(memoryview(data)[header.start():]))


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    for escapes in ((URL_UNIT, "%", "utf-8", "surrogateescape"), (UNICODE_UNIT, "\\u", "utf-16-be", "surrogatepass")):
        if escapes[1] in layer.text and (inner := _unescaped(layer, *escapes)):
            yield inner
    for match in BASE64.finditer(layer.text):
        yield from _from_base64(layer, match)


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Findings in the text as it stands, and all findings, each ordered by start and kind."""
    order = lambda x: (x[1], KINDS.index(x[0]), x[2])
    plain = sorted(plain_findings(text or ""), key=order)
    found, seen, chain = set(plain), set(), [_unwrapped(Layer(text or ""))]
    while chain:
        inner = next(chain[-1], None)
        if inner is None:
            chain.pop()
        elif inner.text:
            digest = hashlib.blake2b(inner.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            mark = (digest, inner.original(0, len(inner.text)))
            if mark not in seen:  # a layer that leads back to itself ends here
                seen.add(mark)
                found |= {(kind, *inner.original(a, b)) for kind, a, b in plain_findings(inner.text)}
                chain.append(_unwrapped(inner))
    return plain, sorted(found, key=order)


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of each document: doc_id, n_assign, n_access, n_hex, base_spans and spans.

    The counts and ``base_spans`` cover what stands in the text as it is;
    ``spans`` adds what was found behind encodings. A span is kind:start:end in
    code points, end exclusive. A null text counts as empty; repeated rows and
    null ids are scanned like others; extra columns are ignored; an empty input
    gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for text in batch.column("text"):
                plain, found = find_secrets(text.as_py())
                kinds = [kind for kind, _, _ in plain]
                rows.append((*map(kinds.count, KINDS), _joined(plain), _joined(found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c)) for c in zip(*rows))],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string")


def redacted(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret, or its encoded form, replaced by a mark."""
    spans = find_secrets(text)[1]
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents, all columns, with the secrets in ``text`` replaced; other texts stay as they are."""
    columns, schema = docs.columns, docs.schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = columns.index("text")
        for batch in batches:
            clean = pa.array([redacted(t.as_py(), mark) for t in batch.column(place)], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([clean if n == place else c for n, c in enumerate(batch.columns)],
                                             batch.schema.names)

    return docs.mapInArrow(redact, schema)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents, with a checksum of those that stand in the text as it is."""
    found = scan_documents(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
