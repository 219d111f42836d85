"""Byte-level BPE encoding and decoding with a bitmap rank queue.

All pieces of a batch are merged together: they lie one after another in one
linked list of tokens, and a bucket per merge rank holds the list positions
whose pair has that rank.  A two-level bitmap marks the buckets in use, so
finding the next rank is a find-first-set.  Entries whose pair has changed
since are skipped when their bucket comes up.  The cost of a piece grows with
its length, not with its square, so very long pieces are no special case.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import groups, map_texts, table
from tallyspark.session import ship_package

#: The published split pattern of the vocabulary: contractions, words, numbers, signs, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The letters, numbers and white space below U+0100.  For texts within that range the
#: same pattern, written with these, gives the same pieces and matches several times faster.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = (rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                 rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")

VOCABULARY = "byte_bpe_50k.tiktoken"

#: A task forgets its encoded pieces beyond this many; they are then encoded again.
REMEMBERED_PIECES = 250_000

#: Characters of text whose pieces are merged together.
MERGED_CHARS = 8_000_000

NONE = np.int32(2**31 - 1)


def read_ranks(data: bytes) -> list[bytes]:
    """Tokens in the order of their ranks, from lines of a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines() or ())}
    return [ranks[i] for i in range(len(ranks))]


class RankQueue:
    """Buckets of list positions by merge rank, under a two-level bitmap."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = ranks != NONE
        ranks, positions = ranks[mergeable], positions[mergeable]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end in zip(cuts, cuts[1:]):
            rank, part = int(ranks[start]), positions[start:end]
            self.buckets.setdefault(rank, []).append(part)
            self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use and its positions in ascending order."""
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        low = (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top ^= 1 << high
        parts = self.buckets.pop(high << 8 | low)
        if len(parts) == 1 and len(parts[0]) == 1:
            return high << 8 | low, parts[0]
        at = np.sort(np.concatenate(parts))
        return high << 8 | low, at[np.concatenate([[True], at[1:] != at[:-1]])]


class Codec:
    """Encodes texts to token ids and decodes them."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN) -> None:
        self.any_split = regex.compile(pattern).findall
        self.latin_split = re.compile(LATIN_PATTERN).findall if pattern == PATTERN else self.any_split
        ids = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((ids[t[:i]] << 32 | ids[t[i:]], rank) for t, rank in ids.items()
                       for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids)
        self.pairs = np.array([p for p, _ in pairs] or [-1], np.int64)
        self.pair_ranks = np.array([r for _, r in pairs] or [NONE], np.int32)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.flat, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, each of which is encoded by itself."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any_split(text)
        return self.latin_split(text)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merged token; NONE where the two don't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.pair_ranks[at], NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one piece after another, and the number of ids of each."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        n = len(owner)
        # token -1 stands behind the last position and ends every list
        token = np.r_[self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(-1)]
        nxt, prev = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        ends = np.cumsum(sizes[sizes > 0])
        nxt[ends - 1], prev[np.r_[0, ends]] = n, n
        nxt[n] = n
        alive = np.ones(n, bool)
        rank = np.r_[self._rank(token[:-1], token[nxt[:-1]]), NONE]
        queue = RankQueue()
        queue.push(rank[:n], np.arange(n, dtype=np.int32))
        while (found := queue.pop()) is not None:
            now, at = found
            at = at[rank[at] == now]  # others are stale
            if not len(at):
                continue
            if len(at) > 1:
                touching = nxt[at[:-1]] == at[1:]
                if touching.any():  # in runs like "aaaa" every second pair merges, from the left
                    i = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(np.r_[True, ~touching], i, 0))
                    at = at[(i - start) % 2 == 0]
            left, gone = prev[at], nxt[at]
            right = nxt[gone]
            made = np.full(len(at), now, np.int32)
            if len(at) > 1 and (same := owner[at[1:]] == owner[at[:-1]]).any():
                # Merging all at once equals merging from the left, unless a merge
                # gives a pair of lower rank, which then has to go first.
                joined = np.r_[nxt[gone[:-1]] == at[1:], False]
                lower = np.minimum(self._rank(token[left], made), self._rank(made, token[right]))
                lower = np.where(joined, np.minimum(lower, self._rank(made, made)), lower)
                if (lower < now).any():
                    later = np.r_[False, same]
                    queue.push(np.full(later.sum(), now, np.int32), at[later])
                    at, left, gone, right, made = (x[~later] for x in (at, left, gone, right, made))
            token[at] = made
            alive[gone], rank[gone] = False, NONE
            nxt[at] = right
            prev[right] = at  # position n takes whatever is written to it
            before = prev[at]
            before = before[(before < n) & np.r_[True, before[1:] != at[:-1]]]
            changed = np.concatenate([at, before])
            rank[changed] = new = self._rank(token[changed], token[nxt[changed]])
            queue.push(new, changed)
        return token[:n][alive], np.bincount(owner[alive], minlength=len(pieces))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and the number of ids of each."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        piece = self.known.__getitem__
        used = [np.fromiter(map(piece, self.split(t)), np.int32) for t in texts]
        if new := [p.encode("utf-8") for p in list(self.known)[len(self.lengths):]]:
            ids, lengths = self.merge(new)
            self.flat, self.lengths = np.r_[self.flat, ids], np.r_[self.lengths, lengths]
        starts = np.cumsum(self.lengths) - self.lengths
        flat, sizes = [], []
        for pieces in used:
            flat.append(_gather(self.flat, starts[pieces], self.lengths[pieces]))
            sizes.append(len(flat[-1]))
        return np.concatenate(flat) if flat else np.zeros(0, np.int32), np.array(sizes, np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return _gather(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` at ``starts`` of ``lengths``, one after another."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> Codec:
    return Codec(list(tokens), pattern)


def _encoder(tokens, pattern: str):
    def prepare():
        codec = _codec(tokens.value, pattern)

        def encode(texts: list[str | None]) -> list:
            parts = [codec.encode(part) for _, part in groups([t or "" for t in texts], MERGED_CHARS)]
            ids, sizes = (np.concatenate(x) for x in zip(*parts))
            return [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(ids))]
        return encode
    return prepare


def _broadcast_vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary file, at most a few megabytes, read once and sent to every executor."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return spark.sparkContext.broadcast(tuple(read_ranks(f.read())))


def encode_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 vocabulary: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``keep`` columns (default ``doc_id``) and ``ids``, the token ids of each row's whole text.

    ``vocabulary`` is the path of a rank file on the machine that starts the
    job, by default the one in the folder that TOKENIZER_DIR names.  Texts that
    are null or empty have no ids.  Special tokens are ordinary text.
    """
    tokens = _broadcast_vocabulary(docs.sparkSession, vocabulary)
    return map_texts(docs, text, keep or ["doc_id"], _encoder(tokens, pattern), "ids array<int>")


def decode_ids(df: DataFrame, ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """``df`` with a column ``decoded``: the bytes that each row's token ids stand for.

    Null or empty ids give no bytes.  An earlier column ``decoded`` is replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    tokens = _broadcast_vocabulary(spark, vocabulary)

    @F.pandas_udf("binary")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(tokens.value, PATTERN)
        for part in parts:
            yield pd.Series([b"" if x is None else codec.decode(np.asarray(x, np.int32)) for x in part], dtype=object)

    return df.withColumn("decoded", decoded(F.col(ids)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of its decoded text."""
    found = decode_ids(encode_texts(table(spark, root, "documents")))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
