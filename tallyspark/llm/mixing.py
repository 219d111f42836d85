"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents stand in hashed order on a line of words, which is
cut into blocks of equal length.  Slot t of the schedule takes the fractional
part of t times the golden ratio, finds the source whose share of the unit
interval holds that point, and takes that source's next block.  So every
stretch of the schedule, long or short, holds the sources near their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import WORD, checkpointed, free_names, ranged, table

GOLDEN = 0.6180339887498949

#: The unit interval's cells, through which slots find their source by an equality join.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """One row per source of ``sized``: ``source_no``, ``source_size``, ``target`` in words, and its interval.

    Sources take ``weights`` in turn, in code point order with null last.
    Together they get ``share`` times all words.  None gets over ``most`` times
    its own words: the excess goes to the others by weight.  The common
    factor of the weights is the largest at which the sources that it fills
    leave the rest what the weights ask for.
    """
    def before(w):
        return w.rowsBetween(Window.unboundedPreceding, -1)

    alphabetic, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_limit = Window.orderBy("limit", "source_no")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (sources.withColumn("source_no", F.row_number().over(alphabetic))
               .withColumn("weight", F.lit([float(w) for w in weights])[(F.col("source_no") - 1) % len(weights)])
               .withColumn("limit", most * F.col("source_size") / F.col("weight")))
    filled = F.coalesce(F.sum(most * F.col("source_size")).over(before(by_limit)), F.lit(0.0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before(by_limit)), F.lit(0.0))
    factor = (share * F.sum("source_size").over(every) - filled) / left
    sources = sources.withColumn("factor", factor).withColumn(
        "factor", F.max(F.when(F.col("factor") <= F.col("limit") * (1 + 1e-12), F.col("factor"))).over(every))
    target = F.least(most * F.col("source_size"), F.coalesce("factor", F.col("limit")) * F.col("weight"))
    sources = sources.withColumn("target", target)
    total, upto = F.sum("target").over(every), F.sum("target").over(Window.orderBy("source_no"))
    return checkpointed(sources.select(
        F.col("source").alias("of_source"), "source_no", "source_size", "target",
        F.try_divide(upto - F.col("target"), total).alias("low"), F.try_divide(upto, total).alias("high")))


def _running(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over earlier rows of ``group``, in parallel within each group."""
    parts = ranged(df, group, order)
    sums = parts.groupBy(F.col("part").alias("p"), F.col(group).alias("g")).agg(F.sum(value).alias("s"))
    earlier = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("p", "g", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (summed.join(offsets, (F.col("part") == F.col("p")) & (F.col(group) == F.col("g")))
            .withColumn(name, F.col("offset") + F.col("within")).drop("p", "g", "part", "offset", "within"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``slot``, ``source_no`` and ``rank``: each slot's source and which of that source's blocks it takes.

    A source whose share is too small to be hit gets one slot at its place in the interval.
    """
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    slots = int(total // block_words) + 1
    point = F.pmod(F.col("slot") * GOLDEN, F.lit(1.0))
    hits = (sources.sparkSession.range(slots).select(F.col("id").alias("slot"))
            .withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS)))
    spans = sources.where("high > low").select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("of_cell"))
    hits = hits.join(spans, (F.col("cell") == F.col("of_cell")) & (F.col("point") >= F.col("low"))
                     & (F.col("point") < F.col("high"))).select("slot", "source_no")
    hit = hits.select(F.col("source_no").alias("n")).distinct()
    missed = sources.where("target > 0").join(hit, F.col("source_no") == F.col("n"), "left_anti").select(
        F.floor(F.col("low") * slots).alias("slot"), "source_no")
    return _running(hits.unionByName(missed).withColumn("one", F.lit(1)), "source_no", "slot", "one", "rank").drop("one")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = 4096) -> DataFrame:
    """What the mix takes of each document, in slots.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``slot``,
    ``copy`` (0 for the first pass over the source) and ``words``, the number taken
    for that slot; a copy is taken from its first word on.  A document of which
    nothing is taken has one row with null slot, copy and words.  Null and empty
    texts have size 0.  The same rows give the same mix.
    """
    sized = checkpointed(docs.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"),
                                     word_count(F.col(text)).alias("size")))
    sources = source_targets(sized, list(weights), share, most)
    slots = checkpointed(schedule(sources, block_words))
    blocks = slots.groupBy(F.col("source_no").alias("n")).agg(F.count("*").alias("blocks"))
    sources = sources.join(blocks, F.col("source_no") == F.col("n"), "left").drop("n")
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
              .withColumn("place", F.xxhash64("id", "size")))
    lined = _running(placed, "source_no", "place", "size", "start")

    whole = F.floor("target")
    start = F.col("start") + F.col("copy") * F.col("source_size")
    end = F.least(start + F.col("size"), whole)
    per_block = F.col("target") / F.col("blocks")
    copies = lined.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)))
    taken = (copies.withColumn("from", start).withColumn("to", end)
             .withColumn("rank", F.explode_outer(F.when(F.col("to") > F.col("from"), F.sequence(
                 F.greatest(F.floor(F.col("from") / per_block) - 1, F.lit(0)),
                 F.least(F.floor(F.col("to") / per_block) + 1, F.col("blocks") - 1)))))
             .withColumn("first", F.floor(F.col("rank") * per_block))
             .withColumn("last", F.when(F.col("rank") == F.col("blocks") - 1, whole)
                         .otherwise(F.floor((F.col("rank") + 1) * per_block)))
             .withColumn("words", F.when(F.col("rank").isNotNull(), F.least("to", "last") - F.greatest("from", "first")))
             .where("words > 0 or (copy = 0 and rank is null)"))
    when = slots.select(F.col("source_no").alias("of_no"), F.col("rank").alias("of_rank"), "slot")
    return (taken.join(when, (F.col("source_no") == F.col("of_no")) & (F.col("rank") == F.col("of_rank")), "left")
            .select(F.col("id").alias(doc_id), "size", "source_size", "target", "slot",
                    F.when(F.col("words") > 0, F.col("copy")).alias("copy"), "words"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str = "n_chars",
                    **settings) -> DataFrame:
    """The documents that the mix takes, in the order of its schedule, with the columns of ``docs``.

    A document taken twice has two rows.  Where a source's target ends within
    a document, that copy holds only the words up to there.  Ids should be
    unique; rows that share an id are taken alike.
    """
    of, copy, size, words, slot = free_names(docs, "of", "copy", "size", "words", "slot")
    copies = (mix(docs, doc_id, text, **settings).where("copy is not null").groupBy(
        F.col(doc_id).alias(of), F.col("copy").alias(copy), F.col("size").alias(size))
              .agg(F.sum("words").alias(words), F.min("slot").alias(slot)))
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                               F.lit(1), F.col(words).cast("int")), "")
    taken = docs.join(copies, F.col(doc_id).eqNullSafe(F.col(of))).withColumn(
        text, F.when(F.col(words) < F.col(size), cut).otherwise(F.col(text)))
    return (taken.withColumn(n_chars, F.length(text).cast("long"))
            .sort(slot, doc_id, copy).select(*docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into the mix of all sources."""
    mixed = mix(table(spark, root, "documents"))
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(
        F.coalesce(F.sum("words"), F.lit(0)).alias("taken"))
