"""Alignment against a plain version that compares all byte ends of each text."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deliverylens.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def slow_alignment(rows):
    byte_side, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_side.encode_special_tokens = True
    tables = [side.tokens for side in ta.tokenizers(*FILES)]
    grouped, holders = [], Counter()
    for key, text in rows:
        sides = [byte_side.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if any(b"".join(table[i] for i in ids) != b" " + (text or "").encode() for table, ids in zip(tables, sides)):
            sides = [[], []]
        ends = []
        for table, ids in zip(tables, sides):
            at = 0
            ends.append([at := at + len(table[i]) for i in ids])
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(ids, es) if before < e <= cut] for ids, es in zip(sides, ends)]
                  for before, cut in zip([0, *cuts], cuts)]
        links = [(a, b) for first, second in groups for a in first for b in second]
        holders.update(set(links))
        grouped.append((key, *map(len, sides), groups, links))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    for key, n_a, n_b, groups, links in grouped:
        names = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (key, n_a, n_b, len(groups), len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links),
               hashlib.sha256(names.encode()).hexdigest() if groups else "")


def test_alignment_matches_a_plain_version(spark, monkeypatch):
    rng = random.Random(12)
    words = ["It's", "unbelievable", "naïve", "日本語", "\n\n", "  ", "12345", "<|endoftext|>", "</s>", "<0x0A>", "𝒳", "é", "\t", "Zürich.", "a"]
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(40)))) for n in range(80)]
    rows += [(90, None), (91, ""), (92, " "), (93, "a▁b"), (None, "no id"), (3, rows[3][1]), (94, "x" * 3000), (95, "\n"), (96, "\x00 \xa0 a")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, pair int, block string").repartition(3)
    expected = Counter(slow_alignment(rows))
    assert Counter(map(tuple, ta.align_tokens(docs, *FILES).collect())) == expected
    assert {r[0]: r[1] for r in expected}[93] == 0 and sum(r[1] > 0 for r in expected) > 70

    blocks = ta.align_blocks(docs.limit(0), *FILES)
    assert blocks.count() == 0 and ta.align_tokens(docs.limit(0), *FILES).count() == 0


def test_small_blocks_give_the_same_rows():
    byte_side, piece_side = ta.tokenizers(*FILES)
    aligner = ta.Aligner(byte_side.tokens, piece_side.tokens)
    for text in ("the cat sat", "antidisestablishmentarianism the", "the"):
        windows, at = aligner.windows(byte_side.encode(text, len(text)), piece_side.encode(text))
        assert at[0] == 0 and len(windows) == len(text.split())
    assert len(aligner) == 4  # "the" is aligned once


def test_words_between_single_spaces_in_many_blocks_of_which_few_are_read_at_once(spark, monkeypatch):
    rng, written, write = random.Random(7), [], ta.materialise
    words = ["It's", "unbelievable", "naïve,", "日本語", "end.\n\nNext", "12345", "<|endoftext|>", "</s>", "𝒳", "a\tb", "a", "don't", "#&%"]
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for n in range(200)] + [(200, "a▁b a"), (201, None)]
    monkeypatch.setattr(ta, "BLOCK_CHARS", 500)
    monkeypatch.setattr(ta, "materialise", lambda *given: written.append(write(*given)) or written[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert Counter(map(tuple, ta.align_tokens(docs, *FILES).collect())) == Counter(slow_alignment(rows))
    files = [pq.ParquetFile(path).metadata for path in Path(written[0][1].removeprefix("file:")).glob("*.parquet")]
    groups = [file.row_group(n).num_rows for file in files for n in range(file.num_row_groups)]
    assert sum(groups) > 50 and max(groups) <= 8
