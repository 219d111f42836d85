"""SimHash near-duplicate detection by ball hashing.

A document's fingerprint has 64 bits; near-duplicates differ in few of them.
Two fingerprints within ``max_bits`` share a point at most half as far from
each, so every distinct fingerprint emits all points within that half radius
and equal points meet in one shuffle.  All fingerprints around one point lie
within ``max_bits`` of each other, so linking each to the smallest of them
keeps every link without listing pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, map_texts, table
from tallyspark.llm.components import connected_components

#: Shingles whose bits are counted at once, to bound memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = words[at:at + CHUNK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if n > 1 else [words]
        hashes = b"".join([digest(join(s), 42) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    return lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``), a > b, that join all fingerprints within ``max_bits``
    of each other into the same connected components.  ``max_bits`` must be even."""
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be an even number")
    flips = [_signed(sum(1 << b for b in bits))
             for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    ball = (prints.select(F.col(column).alias("a")).where("a is not null").distinct()
            .select("a", F.explode(F.lit(flips)).alias("flip"))
            .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point")))
    met = ball.select("a", F.min("a").over(Window.partitionBy("point")).alias("b"))
    return (met.where("a > b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``simhash`` (bigint) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Texts that are
    null or without words have fingerprint 0 and are linked like any other.
    Rows with a null id keep their fingerprint and the component of the others.
    """
    prints = checkpointed(map_texts(docs, text, [doc_id], _fingerprints(shingle_words), "simhash bigint"))
    first = prints.groupBy("simhash").agg(F.min(doc_id).alias("first_id"))
    links = connected_components(fingerprint_links(prints, "simhash", max_bits), "a", "b")
    rooted = first.join(links, first["simhash"] == links["node"], "left").select(
        F.col("simhash").alias("of"), "first_id", F.coalesce("component", "simhash").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("of", F.col("root").alias("of_root")).join(roots, F.col("of_root") == F.col("root"))
    return (prints.join(named.select("of", "component_id"), F.col("simhash") == F.col("of"))
            .select(doc_id, "simhash", "component_id"))


def document_simhash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_components(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
