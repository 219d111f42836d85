"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to one cell in each of three rows of cells.  Subtracting the cells of
two versions leaves only the digests that differ; a cell that holds a single
one gives it away, and taking it out of its other cells frees further ones.
When that stops before all cells are empty, the digests are compared again in
larger tables.  Everything is computed within the row of a pair of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import ranged, table

ROWS = 3

#: Cells per row of a stored fingerprint.
WIDTH = 4

#: Cells per row of the tables tried for each share of the digests, in turn.
WIDTHS = (6, 18, 72, 1024)

#: Digests per table when the stored fingerprints hold too many differences.
SHARE = 8

ROUNDS = 8

#: Documents whose ids agree up to so many are brought together to find each one's successor.
NEIGHBOURS = 128


def digests(text: Column) -> Column:
    """Digests of the different paragraphs (non-blank lines) of a text; none for a null text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.length(F.trim(x)) > 0)
    return F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _cell(digest: Column, row: int, width: int) -> Column:
    return F.pmod(F.shiftrightunsigned(digest, 20 * row), F.lit(width)).cast("int") + row * width


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def cells(found: Column, width: int) -> Column:
    """The table of the digests ``found``: per cell their number, and the XOR of them and of their hashes."""
    def row(r: int) -> Column:
        def cell(places: Column, c: Column) -> Column:
            return _let(F.filter(found, lambda d, i: places[i] == c), lambda inside: F.struct(
                F.size(inside).alias("n"), _xor(inside).alias("key"),
                _xor(F.transform(inside, lambda d: F.xxhash64(d))).alias("check")))
        return _let(F.transform(found, lambda d: _cell(d, r, width)), lambda places: F.transform(
            F.sequence(F.lit(r * width), F.lit((r + 1) * width - 1)), lambda c: cell(places, c)))
    return F.concat(*map(row, range(ROWS)))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"),
        x["check"].bitwiseXOR(y["check"]).alias("check")))


def peel(difference: Column, width: int) -> Column:
    """The digests left in a subtracted table: a struct of arrays ``first`` (only in the first
    version) and ``second``; null if some can't be recovered from a table of this width."""
    none = F.array().cast("array<long>")

    def pure(state: Column) -> Column:
        """Cells that hold a single digest, each digest once, with the cells it was added to."""
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
        return F.array_distinct(F.transform(alone, lambda c: F.struct(
            c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"),
            *[_cell(c["key"], r, width).alias(f"at{r}") for r in range(ROWS)])))

    def without(state: Column, single: Column) -> Column:
        def emptied(cell: Column, i: Column) -> Column:
            inside = F.filter(single, lambda s: (s["at0"] == i) | (s["at1"] == i) | (s["at2"] == i))
            return F.aggregate(inside, cell, lambda c, s: F.struct(
                (c["n"] - s["n"]).alias("n"), c["key"].bitwiseXOR(s["key"]).alias("key"),
                c["check"].bitwiseXOR(s["check"]).alias("check")))

        def keys(sign: int) -> Column:
            return F.transform(F.filter(single, lambda s: s["n"] == sign), lambda s: s["key"])
        return F.when(F.size(single) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], emptied).alias("cells"),
            F.concat(state["first"], keys(1)).alias("first"), F.concat(state["second"], keys(-1)).alias("second")))

    def step(state: Column, _: Column) -> Column:
        return _let(pure(state), lambda single: without(state, single))

    start = F.struct(difference.alias("cells"), none.alias("first"), none.alias("second"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(
        ~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)),
        F.struct(s["first"].alias("first"), s["second"].alias("second"))))


def differences(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Digests only in ``a`` (field ``first``) and only in ``b`` (``second``).

    The stored tables are tried first.  If they hold too many differences, the
    digests are dealt into shares of about SHARE and each share is compared in
    larger and larger tables.
    """
    shares = F.ceil((F.size(a) + F.size(b)) / SHARE).cast("int")

    def share(i: Column) -> Column:
        def part(x: Column) -> Column:
            return F.filter(x, lambda d: F.pmod(F.xxhash64(d), shares) == i)
        return _let(F.struct(part(a).alias("a"), part(b).alias("b")), lambda x: F.coalesce(
            *[peel(subtract(cells(x["a"], w), cells(x["b"], w)), w) for w in WIDTHS]))

    larger = _let(F.transform(F.sequence(F.lit(0), shares - 1), share), lambda dealt: F.struct(
        F.flatten(F.transform(dealt, lambda x: x["first"])).alias("first"),
        F.flatten(F.transform(dealt, lambda x: x["second"])).alias("second")))
    return F.coalesce(peel(subtract(table_a, table_b), WIDTH), larger)


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Shared digests as a share of all digests of both versions; 1 if neither has any."""
    every = F.size(a) + F.size(differing["second"])
    return F.when(every == 0, 1.0).otherwise((F.size(a) - F.size(differing["first"])) / every)


def written(table_cells: Column) -> Column:
    """A fingerprint as text: each cell's number and digest in hexadecimal."""
    return F.lower(F.array_join(F.transform(table_cells, lambda c: F.concat(
        F.hex(c["n"].cast("long")), F.lit("."), F.hex(c["key"]))), "-"))


def with_next_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next larger id, after the last one the first.

    Ids are grouped by their value, so groups are small whatever the ids are,
    and the first document of each group is also sent to the group before.
    """
    group = F.floor(F.col("id") / NEIGHBOURS)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    firsts = ranged(docs.select(F.col(doc_id).alias("id")).where("id is not null")
                    .groupBy(group.alias("group")).agg(F.min("id").alias("first_id")), "group")
    ends = firsts.groupBy("part").agg(F.max("group").alias("end")).withColumn("end", F.coalesce(
        F.lag("end").over(Window.orderBy("part")), F.max("end").over(Window.partitionBy())))
    sent = (firsts.withColumn("before", F.lag("group").over(Window.partitionBy("part").orderBy("group")))
            .join(ends.withColumnRenamed("part", "of_part"), F.col("part") == F.col("of_part"))
            .select("first_id", F.coalesce("before", "end").alias("before")))
    placed = (rows.join(sent, F.col("id") == F.col("first_id"), "left")
              .withColumn("to", F.explode(F.when(F.col("before").isNull(), F.array(F.struct(
                  group.alias("group"), F.lit(False).alias("sent")))).otherwise(F.array(
                      F.struct(group.alias("group"), F.lit(False).alias("sent")),
                      F.struct(F.col("before").alias("group"), F.lit(True).alias("sent"))))))
              .select("id", "text", "to.group", "to.sent"))
    following = F.lead("text").over(Window.partitionBy("group").orderBy("sent", "id"))
    return placed.withColumn("next_text", following).where("not sent").select("id", "text", "next_text")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness.

    The edited text has the second half replaced by the beginning of the next document.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    texts = with_next_text(table(spark, root, "documents"), "doc_id", "text")
    found = texts.select(
        "id", n.cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(edited).alias("edited"), digests(F.col("next_text")).alias("next"))
    names = ("own", "edited", "next")
    tables = found.select("*", *[cells(F.col(c), WIDTH).alias(f"{c}_table") for c in names])
    peeled = tables.select("*", *[differences(F.col("own"), F.col(c), F.col("own_table"), F.col(f"{c}_table"))
                                  .alias(f"{c}_differs") for c in names[1:]])
    return peeled.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", written(F.col("own_table")).alias("fingerprint"),
        written(F.col("edited_table")).alias("edited_fingerprint"),
        *[likeness(F.col("own"), F.col(c), F.col(f"{c}_differs")).alias(f"near_{c}") for c in names[1:]])
