"""Encoding texts by vocabulary files of public tokenizers, fast enough for whole corpora.

A split pattern cuts a text into pieces that are encoded one by one, and most
pieces of a corpus recur.  So the ids of a piece are remembered as bytes, and a
text's ids are those bytes joined together.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

from tallyspark.llm.bpe import PATTERN, Codec

#: A piece's ids are forgotten, with all others, beyond this many pieces.
REMEMBERED_PIECES = 400_000

#: Longer pieces go to the encoder whose time grows with their length only.
LONG_PIECE = 50_000


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The vocabulary file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for their own byte; the other bytes, in
    ascending order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids of texts by a byte-level BPE vocabulary in JSON form."""

    def __init__(self, data: bytes) -> None:
        described = json.loads(data)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items()
               if token not in self.special}
        self.tokens = sorted(ids, key=ids.__getitem__)
        if [ids[t] for t in self.tokens] != list(range(len(ids))):
            raise ValueError("the ids of the vocabulary are not the ranks of its merges")
        self.size = len(ids) + len(self.special)
        self.codec = Codec(self.tokens, PATTERN)
        self.encode_piece = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}).encode_ordinary
        self.at_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        encoder = self

        class Known(dict):
            def __missing__(self, piece: str) -> bytes:
                found = self[piece] = encoder._piece(piece)
                return found
        self.known = Known()

    def _piece(self, piece: str) -> bytes:
        ids = self.encode_piece(piece) if len(piece) < LONG_PIECE else self.codec.merge([piece.encode("utf-8")])[0]
        return np.array(ids, "<u4").tobytes()

    def plain(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers; names of special tokens are ordinary text."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.codec.split(text)))

    def with_special(self, text: str) -> bytes:
        """Like ``plain``, but the name of a special token within the text becomes that token."""
        parts, at = [], 0
        for found in self.at_special.finditer(text):
            parts += [self.plain(text[at:found.start()]), np.uint32(self.special[found[0]]).astype("<u4").tobytes()]
            at = found.end()
        return b"".join([*parts, self.plain(text[at:])]) if at else self.plain(text)


@lru_cache(maxsize=2)
def byte_level_encoder(data: bytes) -> ByteLevelEncoder:
    """The encoder of a vocabulary file, made once per Python process."""
    return ByteLevelEncoder(data)
