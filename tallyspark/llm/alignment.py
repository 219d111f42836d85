"""Aligning the tokens of two tokenizers over the same texts.

Each tokenizer's tokens and the bytes they cover form a sparse incidence
matrix, kept in compressed rows.  The product of one with the transpose of the
other, built row by row, holds the pairs of tokens that share bytes.  Where
tokens of both end, the text is cut into groups; products of the tokens'
group incidences hold the pairs that share a group.

How often two ids are linked is counted over the whole corpus.  Documents lie
in blocks of bounded size, and a block exchanges only its different pairs of
ids with the others, not its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import groups, table
from tallyspark.llm.vocabularies import byte_level_encoder, read_vocabulary
from tallyspark.session import new_work_dir, ship_package

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Characters of text whose groups are listed at once.
LISTED_CHARS = 500_000

#: Links of one block of documents, at most, unless a single document has more.
BLOCK_LINKS = 4_000_000


class Incidence(NamedTuple):
    """A sparse 0/1 matrix in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Incidence:
        """Each row has the next ``lengths[i]`` columns."""
        starts = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))], rows[order], len(self.starts) - 1)

    def rows(self, first: int, end: int) -> Incidence:
        """The rows from ``first`` up to ``end``."""
        starts = self.starts[first:end + 1]
        return Incidence(starts - starts[0], self.columns[starts[0]:starts[-1]], self.width)


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the nonzero cells of ``left`` times ``right``, in order.

    Every row of the product gathers the rows of ``right`` that the row's
    columns name, and adds up cells that meet.
    """
    lengths = np.diff(right.starts)[left.columns]
    before = np.cumsum(lengths) - lengths
    at = np.repeat(right.starts[left.columns] - before, lengths) + np.arange(lengths.sum())
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), lengths)
    cells = rows * right.width + right.columns[at]
    if len(cells) and (cells[1:] < cells[:-1]).any():
        cells.sort()
    new = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][:len(cells)])
    return cells[new] // max(right.width, 1), cells[new] % max(right.width, 1), np.diff(np.r_[new, len(cells)])


class Aligned(NamedTuple):
    """Tokens of both sides of some texts, one text after another, and their incidences."""
    a_bytes: Incidence
    b_bytes: Incidence
    a_groups: Incidence
    b_groups: Incidence


def aligned(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Aligned:
    """The incidences of two token lists, given by their tokens' lengths in bytes, that cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)

    def of_groups(ends: np.ndarray) -> Incidence:
        return Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts))
    return Aligned(Incidence.of_runs(a_lengths), Incidence.of_runs(b_lengths), of_groups(a_ends), of_groups(b_ends))


class TokenBytes:
    """The bytes of a tokenizer's tokens, one token after another."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray, written: np.ndarray) -> bool:
        """Whether the tokens ``ids`` have, joined, the bytes ``written``."""
        sizes = self.sizes[ids]
        if sizes.sum() != len(written):
            return False
        at = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        at += np.arange(len(written))
        return np.array_equal(self.joined[at], written)


class Pair:
    """The two tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        self.a = byte_level_encoder(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        named = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes, self.b_bytes = TokenBytes(self.a.tokens), TokenBytes([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode("utf-8")
                                                                          for i, p in enumerate(named)])
        self.a_sizes, self.b_sizes = self.a_bytes.sizes, self.b_bytes.sizes
        # the text of an id and what stands behind it: "," within a side, "|" between sides, ";" between groups
        self.names = [f"{i}{mark}" for i in range(max(self.a.size, len(named))) for mark in (",", "|", ";", "")]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids of a space and ``text``; none if the text is empty or a side doesn't give it back."""
        none = np.zeros(0, np.int32), np.zeros(0, np.int32)
        if not text:
            return none
        whole = f" {text}"
        a = np.frombuffer(self.a.plain(whole), "<u4").astype(np.int32)
        b = np.array(self.b.encode(text, num_threads=1), np.int32)
        written = np.frombuffer(whole.encode("utf-8"), np.uint8)
        return (a, b) if self.b_bytes.spell(b, written) and self.a_bytes.spell(a, written) else none

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str]:
        """The number of groups, and ``a1,a2|b1;a3|b2``: the ids of both sides, group by group."""
        if not len(a):
            return 0, ""
        found = aligned(self.a_sizes[a], self.b_sizes[b])
        group = np.r_[found.a_groups.columns, found.b_groups.columns]
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side = group[order], side[order]
        mark = np.r_[np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0)), 3]
        return found.a_groups.width, "".join(map(self.names.__getitem__, (np.r_[a, b][order] * 4 + mark).tolist()))


@lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


def _vocabularies(spark: SparkSession, byte_level: bytes | None, pieces: bytes | None):
    """Both vocabulary files, a few megabytes at most, sent to every executor."""
    return spark.sparkContext.broadcast((byte_level or read_vocabulary(BYTE_LEVEL), pieces or read_vocabulary(PIECES)))


def _int_lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([len(p) for p in parts])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def align_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                byte_level: bytes | None = None, pieces: bytes | None = None) -> DataFrame:
    """``doc_id``, ``a_ids`` and ``b_ids`` (both tokenizers' ids), ``n_groups`` and ``groups`` of every row.

    ``groups`` lists both sides' ids group by group, as ``a1,a2|b1;a3|b2``.
    Both encode a space and the text; names of special tokens are ordinary
    text.  A text that is null or empty, or that one of the tokenizers doesn't
    give back byte by byte, has no tokens.  Rows that share an id stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabularies = _vocabularies(spark, byte_level, pieces)
    names = [doc_id, "a_ids", "b_ids", "n_groups", "groups"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*vocabularies.value)
        for batch in batches:
            # the listed groups are longer than the texts, so few of them are held at once
            for first, texts in groups(batch.column(1).fill_null("").to_pylist(), LISTED_CHARS):
                both = [pair.encode(t) for t in texts]
                n, listed = zip(*[pair.groups(a, b) for a, b in both])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), _int_lists([a for a, _ in both]), _int_lists([b for _, b in both]),
                    pa.array(n, pa.int64()), pa.array(listed, pa.string())], names=names)

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(F.col(doc_id), F.col(text).cast("string").alias("text")).mapInArrow(
        align, f"`{doc_id}` {kind}, a_ids array<int>, b_ids array<int>, n_groups long, groups string")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one list after another, and the lists' lengths."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy()).astype(np.int64)


def token_links(found: DataFrame, doc_id: str = "doc_id", same: str = "bytes",
                byte_level: bytes | None = None, pieces: bytes | None = None) -> DataFrame:
    """One row per link of ``align_texts``' rows: ``doc_id``, the places ``a`` and ``b`` of two tokens in
    ``a_ids`` and ``b_ids``, and ``weight``.

    With ``same="bytes"`` the two share bytes and ``weight`` is their number;
    with ``same="groups"`` they share a group.  Links are listed a stretch of
    rows of the product at a time, so memory is bounded however large a group is.
    """
    spark = found.sparkSession
    ship_package(spark)
    vocabularies = _vocabularies(spark, byte_level, pieces)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*vocabularies.value)
        for batch in batches:
            for i, (a, b) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if not a:
                    continue
                tokens = aligned(pair.a_sizes[a], pair.b_sizes[b])
                left, right = ((tokens.a_bytes, tokens.b_bytes) if same == "bytes" else (tokens.a_groups, tokens.b_groups))
                right = right.transposed()
                # cells that each row gathers
                work = np.r_[0, np.cumsum(np.diff(right.starts)[left.columns])][left.starts]
                first = 0
                while first < len(a):
                    end = max(first + 1, int(np.searchsorted(work, work[first] + 1_000_000, side="right")) - 1)
                    row, column, weight = product(left.rows(first, end), right)
                    ids = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(row), np.int32)), batch.column(0).slice(i, 1))
                    yield pa.RecordBatch.from_arrays(
                        [ids.dictionary_decode(), pa.array(row + first), pa.array(column), pa.array(weight)], names=names)
                    first = end

    names = [doc_id, "a", "b", "weight"]
    kind = dict(found.dtypes)[doc_id]
    return found.select(doc_id, "a_ids", "b_ids").mapInArrow(links, f"`{doc_id}` {kind}, a long, b long, weight long")


PAIR_COLUMNS = "n_a long, n_b long, n_links long, block long, pairs binary, times binary"


def _document_pairs(found: DataFrame, keep: list[str], vocabularies) -> DataFrame:
    """``keep`` columns, the numbers of tokens and links, and each document's different pairs of linked ids
    (``pairs``, 64-bit numbers in ascending order) with how many links have them (``times``)."""
    kept = found.select(*keep)
    schema = ", ".join(f"`{n}` {t}" for n, t in kept.dtypes) + ", " + PAIR_COLUMNS

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*vocabularies.value)
        blocks = count(TaskContext.get().partitionId() << 32)
        block, room = next(blocks), BLOCK_LINKS
        for batch in batches:
            a_all, b_all = batch.column(len(keep)), batch.column(len(keep) + 1)
            made = []
            for i in range(batch.num_rows):
                a, _ = _lists(a_all.slice(i, 1))
                b, _ = _lists(b_all.slice(i, 1))
                row, column, _ = product(*_overlap(pair.a_sizes[a], pair.b_sizes[b]))
                ids, times = np.unique(a[row].astype(np.int64) << 32 | b[column], return_counts=True)
                if len(row) > room and room < BLOCK_LINKS:
                    block, room = next(blocks), BLOCK_LINKS
                room -= len(row)
                made.append((len(a), len(b), len(row), block, ids.tobytes(), times.astype(np.int32).tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), [pa.int64()] * 4 + [pa.binary()] * 2)]
            if made:
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *columns], names=[*keep, *ADDED])

    return found.select(*keep, "a_ids", "b_ids").mapInArrow(pairs, schema)


ADDED = [c.split()[0] for c in PAIR_COLUMNS.split(", ")]


def _overlap(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[Incidence, Incidence]:
    """The factors whose product links tokens that share bytes."""
    b = Incidence.of_runs(b_lengths)
    # every byte lies in one token, so the transpose has one column in each row
    return Incidence.of_runs(a_lengths), Incidence(
        np.arange(b.width + 1), np.repeat(np.arange(len(b_lengths)), b_lengths), len(b_lengths))


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block``, ``pair`` and the number of documents that hold it, for stretches of a block's documents."""
    for batch in batches:
        block = batch.column(0).to_numpy()
        for b in np.unique(block):
            held = [np.frombuffer(x.as_py(), np.int64) for x in batch.column(1).filter(pa.array(block == b))]
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), b)), pa.array(pairs), pa.array(n)],
                                             names=["block", "pair", "n"])


def count_links(found: DataFrame, keep: list[str] | None = None,
                byte_level: bytes | None = None, pieces: bytes | None = None) -> DataFrame:
    """Statistics of the links of every row of ``align_texts``.

    Columns: ``keep`` (default ``doc_id``), ``n_a``, ``n_b`` (tokens),
    ``n_links`` (pairs of tokens that share bytes), ``n_best`` and
    ``count_sum``.  The count of two ids is the number of rows that hold them
    linked; ``count_sum`` adds it up over the links, and ``n_best`` counts the
    links whose count is the highest of all counts with their first id.
    """
    keep = keep or ["doc_id"]
    spark = found.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "links")
    _document_pairs(found, keep, _vocabularies(spark, byte_level, pieces)).write.option("compression", "zstd").parquet(folder)
    documents = spark.read.parquet(folder)

    held = documents.select("block", "pairs").mapInArrow(_block_pairs, "block long, pair long, n long")
    held = held.groupBy("block", "pair").agg(F.sum("n").alias("n"))
    total = held.groupBy(F.col("pair").alias("of")).agg(F.sum("n").alias("total"))
    # at most one row per id of the first tokenizer
    best = total.groupBy(F.shiftright("of", 32).alias("a")).agg(F.max("total").alias("highest"))
    total = total.join(F.broadcast(best), F.shiftright("of", 32) == F.col("a"))
    # a block knows the pairs that only it holds
    known = held.join(total, F.col("pair") == F.col("of")).where("total > n or total = highest").select(
        F.col("block").alias("of_block"), "pair", "total", (F.col("total") == F.col("highest")).alias("is_best"))

    names = [*keep, "n_a", "n_b", "n_links"]
    kinds = dict(documents.dtypes)
    schema = ", ".join(f"`{n}` {kinds[n]}" for n in names) + ", n_best long, count_sum long"

    def scored(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(pair := known["pair"].to_numpy())
        pair, total, is_best = pair[order], known["total"].to_numpy()[order], known["is_best"].to_numpy()[order]
        held = [np.frombuffer(x.as_py(), np.int64) for x in block["pairs"]]
        times = [np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in block["times"]]
        different, which, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_inverse=True, return_counts=True)
        at = np.searchsorted(pair, different)
        there = np.r_[pair, -1][at] == different
        n[there] = total[at[there]]
        best = np.zeros(len(n), np.int64)
        best[there] = is_best[at[there]]
        ends = np.cumsum([0, *map(len, held)])
        sums = [np.diff(np.r_[0, np.cumsum(value[which] * np.concatenate([np.zeros(0, np.int64), *times]))][ends]) for value in (best, n)]
        return pa.table([*[block[c] for c in names], *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])

    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(scored, schema)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in every document, with a digest of the groups."""
    found = align_texts(table(spark, root, "documents")).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)))
    return count_links(found, ["doc_id", "n_groups", "groups_sha256"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
