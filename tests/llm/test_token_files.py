"""Elias-Fano lists and token files round trip exactly."""

import os
import random
import uuid

import numpy as np
import pytest

from deliverylens.llm.token_files import EliasFano, TokenFile, file_bytes, read_token_files, write_token_files
from deliverylens.llm.token_ids import ChunkEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [5, 5, 9, 1 << 40], list(range(3000)),
                                    sorted(random.Random(3).choices(range(10 ** 6), k=2000))])
def test_elias_fano_round_trip(values):
    stored = b"xx" + EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    read, end = EliasFano.read(stored, 2)
    assert end == len(stored) and read.all().tolist() == values
    assert [read.select(i) for i in range(len(values))] == values


def test_space_is_near_the_minimum():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(EliasFano.encode(ends).to_bytes()) * 8 / len(ends) < 2.3 + np.log2(1000)


def test_documents_are_found_by_number():
    packed = [np.arange(n, dtype="<u2").tobytes() for n in (3, 1, 700, 2)]
    stored = TokenFile(file_bytes([None, -5, 4, 4], packed, 2))
    assert stored.doc_ids() == [None, -5, 4, 4]
    assert [stored.document(i).tobytes() for i in range(4)] == packed


def test_written_folder_reads_back_in_order(spark, scratch):
    rng = random.Random(8)
    rows = [(rng.randrange(-50, 5000), " ".join(rng.choices(["Ab", "c\nd", "é", "12", "x."], k=rng.randrange(40))), "z")
            for _ in range(500)] + [(None, "no id", ""), (9999, None, ""), (9998, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(5)
    folder = os.path.join(scratch, uuid.uuid4().hex)
    write_token_files(docs, folder, TOKENIZER, 1, ids_per_file=300)
    read = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    codes, place = ChunkEncoder(TOKENIZER, 1), 0
    for row in read:
        assert row.start == place and len(row.ids) == 4 * row.n_tokens
        place += row.n_tokens
    ids = [r.doc_id for r in read]
    assert ids == sorted(ids, key=lambda d: (d is not None, d or 0))
    want = sorted((str(d), np.frombuffer(codes.encode(t), "<u2").tolist()) for d, t, _ in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in read) == want


def test_empty_input_gives_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.path.join(scratch, uuid.uuid4().hex)
    write_token_files(docs, folder, TOKENIZER, 1)
    assert read_token_files(spark, folder).count() == 0
