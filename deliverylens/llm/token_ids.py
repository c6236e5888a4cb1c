"""Token ids of whole texts, with the tokenizers library and a cache of recurring words.

The supported vocabularies never build a token across the end of a word, so a
text is the sequence of its chunks (white space, then a word), and each chunk
is encoded once and looked up afterwards. Texts with rarer kinds of white space,
whose runs may mix with plain spaces, and texts that name a special token are
encoded whole. All ways give the ids that the library gives for the whole text.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from array import array

import numpy as np

CHUNKS = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: White space and separators beyond space, tab and line ends.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0 ᠎ -‍    ⁠　﻿]")


def _byte_names() -> dict[int, str]:
    """Byte-level vocabularies spell printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


BYTE_NAMES = _byte_names()


def _single_spaced(text: str) -> bool:
    """Whether single spaces and line feeds are all that separates the words."""
    return not ("  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[0] in " \n"
                or text[-1] in " \n" or "\t" in text or "\r" in text or "\x0b" in text or "\x0c" in text)


class _Cache(dict):
    def __init__(self, encode, most: int, ends: dict[str, bytes]):
        super().__init__()
        self.encode, self.most, self.ends = encode, most, ends

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if chunk[-1:] in self.ends and chunk[-2:-1].isalpha():  # a token holds letters or punctuation, not both
            found = self[chunk[:-1]] + self.ends[chunk[-1]]
        else:
            found = self.encode(chunk)
        self[chunk] = found
        return found


class ChunkEncoder:
    """Encodes texts to ids as packed unsigned integers of ``dtype``; ``end_id`` closes each text.

    As in the library, a special token's name in a text gives that token, unless
    ``names_are_text``, which makes it ordinary text.
    """

    def __init__(self, tokenizer_file: str, end_id: int | None = None, cached_chunks: int = 1_200_000,
                 names_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = names_are_text
        names = [] if names_are_text else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = re.compile("|".join(names) or "(?!)", re.I)  # normalising may change their case
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        #: A vocabulary without a normaliser keeps case and the space before a word.
        self.verbatim, self.model = self.tokenizer.normalizer is None, self.tokenizer.model
        ends = {mark: self._encode_whole(mark) for mark in ".,"}
        self.chunks = _Cache(self._encode_whole, cached_chunks // 8, ends)
        self.after_space = _Cache(self._encode_after_space, cached_chunks, ends)

    def _encode_whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _encode_after_space(self, word: str) -> bytes:
        if word.isalpha():  # one run of letters is one piece, which the model can take directly
            if self.verbatim:
                piece = " " + word
            else:
                piece = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
            if self.verbatim or piece.isalpha():
                named = piece.encode().decode("latin-1").translate(BYTE_NAMES)
                return self._pack([token.id for token in self.model.tokenize(named)])
        return self._encode_whole(word if word[0] == "\n" else " " + word)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of one text; a null text counts as empty."""
        if not text:
            return self.end
        if OTHER_SPACE.search(text) or self.names.search(text):
            return self._encode_whole(text) + self.end
        spaced = text[0] == " " and len(text) > 1
        if not _single_spaced(text[spaced:]):
            return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text))) + self.end
        words = text.replace("\n", " \n").split(" ")
        return (b"" if spaced else self.chunks[words[0]]) + b"".join(map(self.after_space.__getitem__, words[1:])) + self.end


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str, end_id: int | None = None) -> ChunkEncoder:
    """One encoder per Python worker, which keeps its cache between tasks."""
    return ChunkEncoder(tokenizer_file, end_id)
