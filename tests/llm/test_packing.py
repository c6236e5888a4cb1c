"""Token ids against the library on whole texts; packed pieces rebuild every document."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deliverylens.llm.packing import SumOfSquaresPacker, pack_documents
from deliverylens.llm.token_ids import ChunkEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a  b\n\n\n c ", "It's  we'll\t\tgo", "x  y 　 z", "café ́x \x1c  y", "日本 語123  45",
         "<|endoftext|> a <|startoftext|>", "a <|EndOfText|>b", "É\r\n\r\nÜ  ", "word " * 700]


@pytest.mark.parametrize("names_are_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_ids_of_the_whole_text(name, names_are_text):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice(" \n\tab's1.é́  ") for _ in range(60)) for _ in range(400)]
    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    if names_are_text:
        whole.encode_special_tokens = True
    codes = ChunkEncoder(os.path.join(FOLDER, name), 1, cached_chunks=50, names_are_text=names_are_text)
    texts += [" ".join(rng.choice(["It's", "a", "dog.", "x,", "7.", ".", "é,", "\nNew"]) for _ in range(9)) for _ in range(300)]
    for text in texts:
        assert np.frombuffer(codes.encode(text), codes.dtype).tolist() == [
            *whole.encode(text or "", add_special_tokens=False).ids, 1], repr(text)


@pytest.mark.parametrize("max_open", [4096, 7])
def test_packer_keeps_every_id_and_pads_little(max_open):
    rng = random.Random(1)
    packer, documents = SumOfSquaresPacker(64, max_open), {}
    for k in range(3000):
        documents[k] = np.array([rng.randrange(9999) for _ in range(rng.choice([1, 5, 17, 40, 63, 64, 200]))])
        packer.add(k, documents[k])
    packer.close()
    rebuilt = {k: np.full(len(v), -1) for k, v in documents.items()}
    for window in packer.closed:
        length = sum(len(p[2]) for p in window)
        assert length == 64 or length & (length - 1) == 0
        for doc, start, ids, total in window:
            assert total == len(documents[doc]) and (rebuilt[doc][start:start + len(ids)] == -1).all()
            rebuilt[doc][start:start + len(ids)] = ids
    assert all((rebuilt[k] == v).all() for k, v in documents.items())
    if max_open == 4096:
        assert sum(len(w) for w in packer.closed) < 3000 * 1.02 + sum(len(v) // 64 for v in documents.values())


def test_documents_are_packed_whole(spark):
    rows = [(k, t, 0) for k, t in enumerate(TEXTS)] + [(4, TEXTS[4], 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    pieces = pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), 1, size=128).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 128 or end & (end - 1) == 0
    totals = {p.doc_id: p.doc_tokens for p in pieces if p.doc_id != 4}
    assert sum(p.length for p in pieces if p.doc_id != 4) == sum(totals.values())
    assert totals[0] == totals[1] == 1
    assert pack_documents(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.json"), 1).count() == 0
