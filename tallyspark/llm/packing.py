"""Packing token ids into training sequences that hold the sources near target proportions.

Every source is a queue of packets, which are documents or, of longer ones,
parts of at most one sequence.  In each round a queue's deficit grows by its
share of a sequence, and the queue sends its next packets as long as their
tokens fit into the deficit; what is left is carried into the next round.  So
after any round each source has sent its share but for less than one packet.

A queue's deficit after a round is its share of all rounds so far less what it
has sent.  A packet hence leaves in the first round whose shares reach the end
of that packet in its queue, which running totals give for all packets at
once, over any number of partitions.  A running total over the packets in the
order in which they leave then gives each its place in the sequences.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import map_texts, ranged, table
from tallyspark.llm.vocabularies import byte_level_encoder, read_vocabulary
from tallyspark.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"

#: Bytes of one token id.
ID = 4


def _encode(vocabulary, end: int):
    def prepare():
        encoder, last = byte_level_encoder(vocabulary.value), np.array([end], "<u4").tobytes()
        return lambda texts: [[encoder.with_special(t or "") + last for t in texts]]
    return prepare


def packets(docs: DataFrame, doc_id: str, text: str, source: str, length: int, end: int, vocabulary: bytes) -> DataFrame:
    """A written table of ``doc_id``, ``source``, ``doc_tokens``, ``start``, ``n`` and ``ids`` (little-endian
    32-bit numbers) of every packet, which its number ``packet`` tells apart."""
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    # the vocabulary has a few megabytes at most
    encoded = map_texts(named, "text", ["doc_id", "source"], _encode(spark.sparkContext.broadcast(vocabulary), end), "ids binary")
    tokens = F.floor(F.length("ids") / ID)
    cut = F.transform(F.sequence(F.lit(0), (tokens - 1).cast("int"), F.lit(length)), lambda at: F.struct(
        at.cast("long").alias("start"), F.substring("ids", at * ID + 1, F.lit(length * ID)).alias("ids")))
    folder = new_work_dir(spark, "packets")
    (encoded.select("doc_id", "source", tokens.cast("long").alias("doc_tokens"), F.explode(cut).alias("part"))
     .select("doc_id", "source", "doc_tokens", "part.*", F.floor(F.length("part.ids") / ID).cast("long").alias("n"),
             F.monotonically_increasing_id().alias("packet"))
     .write.option("compression", "zstd").parquet(folder))
    return spark.read.parquet(folder)


def _upto(df: DataFrame, groups: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` up to each row, within ``groups``, in parallel within each group."""
    parts = ranged(df, *groups, *order)
    sums = parts.groupBy("part", *groups).agg(F.sum(value).alias("s"))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(F.col("part").alias("of_part"), *[F.col(g).alias(f"of_{g}") for g in groups],
                         F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("before"))
    same = F.col("part") == F.col("of_part")
    for g in groups:
        same = same & (F.col(g) == F.col(f"of_{g}"))
    within = Window.partitionBy("part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parts.withColumn("within", F.sum(value).over(within)).join(before, same)
    return summed.select(*df.columns, (F.col("before") + F.col("within")).alias(name))


def queues(sent: DataFrame, weights: dict[str | None, int] | None) -> DataFrame:
    """``queue``, ``weight`` and ``all_weights`` of every source; sources in code point order, null last."""
    sources = sent.groupBy(F.col("source").alias("of_source")).agg(F.sum("n").alias("weight"))
    if weights is not None:
        given = F.lit(1)
        for name, weight in weights.items():
            given = F.when(F.col("of_source").eqNullSafe(F.lit(name)), F.lit(int(weight))).otherwise(given)
        sources = sources.withColumn("weight", given.cast("long"))
    return sources.select("of_source", F.row_number().over(Window.orderBy(F.col("of_source").asc_nulls_last())).alias("queue"),
                          "weight", F.sum("weight").over(Window.partitionBy()).alias("all_weights"))


def rounds(sent: DataFrame, length: int, weights: dict[str | None, int] | None = None) -> DataFrame:
    """``packet``, ``n``, ``queue``, ``queue_end`` (its queue's tokens up to its end) and ``round``, in which it leaves."""
    named = sent.select("packet", "n", "source", F.xxhash64("doc_id").alias("place")).join(
        queues(sent, weights), F.col("source").eqNullSafe(F.col("of_source")))
    lined = _upto(named.select("packet", "n", "place", "queue", "weight", "all_weights"), ["queue"], ["place", "packet"],
                  "n", "queue_end")
    # the first round r with r * length * weight / all_weights >= queue_end, in whole numbers
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    share = exact("weight") * F.lit(length).cast("decimal(9,0)")
    due = lined.withColumn("reached", exact("queue_end") * exact("all_weights")).withColumn("share", share)
    return due.select("packet", "n", "queue", "queue_end", F.expr("(reached + share - 1) div share").alias("round"))


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", length: int = 2048,
         weights: dict[str | None, int] | None = None, end: int = 1, vocabulary: bytes | None = None) -> DataFrame:
    """All documents' token ids in sequences of ``length``, one row per piece.

    Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``length`` and ``ids`` of the piece (little-endian 32-bit numbers);
    ``doc_tokens``, with the id ``end`` that closes each document;
    ``sequence_id`` and ``offset``, its place there.  All sequences but the
    last are full.  ``weights`` are the sources' target proportions as whole
    numbers (1 for a source that isn't named); without them, sources have the
    proportions of their tokens, so that all queues end together.  Once a queue
    is empty, the others share its place by their weights.

    Null and empty texts consist of the closing id.  Documents without a source
    are a source of their own.  Rows that share an id are packed one by one.
    """
    if length < 1 or any(w < 1 for w in (weights or {}).values()):
        raise ValueError("the length and all weights must be at least 1")
    sent = packets(docs, doc_id, text, source, length, end, vocabulary or read_vocabulary(VOCABULARY))
    placed = _upto(rounds(sent, length, weights), [], ["round", "queue", "queue_end"], "n", "end").withColumn(
        "begin", F.col("end") - F.col("n"))
    # a packet is no longer than a sequence, so it lies in two at most
    at, zero = F.col("begin") % length, F.lit(0).cast("long")
    sequence, first = F.expr(f"begin div {length}"), F.least("n", length - at)

    def piece(sequence: Column, offset: Column, skip: Column, tokens: Column) -> Column:
        return F.struct(sequence.alias("sequence_id"), offset.alias("offset"), skip.alias("skip"), tokens.alias("length"))

    pieces = placed.select(F.col("packet").alias("of"), F.inline(F.array(
        piece(sequence, at, zero, first), piece(sequence + 1, zero, first, F.col("n") - first)))).where("length > 0")
    return sent.join(pieces, F.col("packet") == F.col("of")).select(
        F.col("doc_id").alias(doc_id), (F.col("start") + F.col("skip")).alias("start"), "length",
        F.substring("ids", (F.col("skip") * ID + 1).cast("int"), (F.col("length") * ID).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", "offset")


def sequences(pieces: DataFrame, length: int = 2048, padding: int = 0) -> DataFrame:
    """``sequence_id``, ``n_tokens`` and ``ids`` of every sequence, padded to ``length``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids")).withColumn(
        "ids", F.rpad("ids", length * ID, F.lit(np.array([padding], "<u4").tobytes())))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the sequences, with a checksum of its ids."""
    return pack(table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
