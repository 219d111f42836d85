"""Removing lines that repeat an earlier line of the corpus but for a few words.

A line within two word edits of another one becomes the same sequence once the
edited words are left out as gaps, so equal sequences with gaps at equal places
prove that two lines are near.  Lines that share a third are found first, as
others can't be near.  Where only a few lines share it, each is compared with the
others.  Where many do, no two lines are paired, but gaps are narrowed down by
halves: what lies outside the part that holds a gap is hashed to a key, and only
lines that still share a key with another one go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, free_names, sent_if_small, table
from tallyspark.session import new_work_dir

#: Lines of one document are told apart by the last ten digits of a line's place.
PLACES = 10_000_000_000

#: Two lines may differ in one word of so many.
WORDS_PER_EDIT = 5

#: Lines that share a third are compared one by one if there are at most so many of them.
COMPARED = 16

#: The stretches of a line that are halved before the first look at which lines still share a key, and before others.
FIRST_HALVINGS, HALVINGS = "ab", "abab"


def _place(doc_id: Column, line: Column) -> Column:
    """Order of lines over the corpus: by document id, then line number."""
    return (doc_id.cast("decimal(19,0)") * F.lit(PLACES).cast("decimal(11,0)") + line).cast("decimal(38,0)")


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``place`` and ``line`` (with single spaces between its words) of every line with a word; lines end with a line feed."""
    uneven = F.contains(text, F.lit("  "))
    for space in "\t\v\f\r":
        uneven = uneven | F.contains(text, F.lit(space))
    even = F.when(uneven, F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(F.col(text))
    lines = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.posexplode(F.split(even, "\n")).alias("number", "content"))
    return lines.where(~F.col("content").isin("", " ")).select(
        _place(F.col("id"), F.col("number")).alias("place"), F.trim("content").alias("line"))


def with_third_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` with ``keys``, an array, in place of ``words``; any two lines within ``edits`` edits share a key.

    With one edit, the first or last half of the shorter line is in both.  With
    two, so is its first or last third, or there is one edit in each of them and
    the words between are moved by at most one place.  The thirds' lengths are
    rounded down, so that lines of about equal length take the same.  Some keys
    may be null.
    """
    words = F.col("words")

    def length(shorter: Column) -> Column:
        most = F.floor(F.when(twice(shorter), (shorter - 1) / 3).otherwise(shorter / 2)).cast("int")
        # half a word more keeps the logarithm of a power of two from falling below it
        return F.when(most < 4, most).otherwise(F.pow(F.lit(2), F.floor(F.log2(most + 0.5))).cast("int"))

    def twice(shorter: Column) -> Column:
        return (shorter >= 2 * WORDS_PER_EDIT) if edits > 1 else F.lit(False)

    # as columns, the lengths are computed once and not for every key
    lengths = free_names(lines, *[f"length_{less}" for less in range(-1, edits + 1)])
    measured = lines.select("*", *[length(F.size(words) - less).alias(name) for less, name in enumerate(lengths, -1)])
    found = []
    for less in range(edits + 1):
        shorter = F.size(words) - less
        n, new = F.col(lengths[less + 1]), shorter >= WORDS_PER_EDIT
        if less:
            new = new & (n != F.col(lengths[less]))
        found += [F.when(new, F.xxhash64(F.lit(0), n, F.slice(words, F.lit(1), n))),
                  F.when(new, F.xxhash64(F.lit(1), n, F.slice(words, -n, n)))]
        if edits > 1:
            found += [F.when(new & twice(shorter), F.xxhash64(F.lit(2), n, F.slice(words, n + i, n))) for i in (1, 2)]
    return measured.select(*[c for c in lines.columns if c != "words"], F.array(*found).alias("keys"))


def halved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the stretch ``name`` cut in halves, one row for each way to deal its gaps to the halves.

    A stretch has the ``words`` of its line and ``gaps``; ``extra`` gaps hold no
    word of this line, but one that the other line has beyond it.  A half without
    a gap goes into the key.  Only the stretch ``a`` can have two gaps; if each
    half gets one, the second half becomes ``b``.
    """
    s, left = F.col(name), F.col("left")
    ways = F.array(*[F.struct(F.lit(g).alias("gaps"), F.lit(x).alias("extra")) for g in range(3) for x in range(g + 1)])
    n = F.size(s.words) + s.extra
    half = F.when(n > s.gaps, F.floor(n / 2)).otherwise(0).cast("int")
    dealt = rows.select("*", half.alias("half"), F.explode(ways).alias("left")).where(
        (left.gaps <= s.gaps) & (left.gaps <= F.col("half")) & (s.gaps - left.gaps <= n - F.col("half"))
        & (s.extra - left.extra).between(0, s.gaps - left.gaps))

    cut = F.col("half") - left.extra
    before, after = F.slice(s.words, F.lit(1), cut), F.slice(s.words, cut + 1, F.size(s.words))
    first = stretch(before, left.gaps, left.extra)
    second = stretch(after, s.gaps - left.gaps, s.extra - left.extra)
    closed = F.when(left.gaps == 0, before).when(left.gaps == s.gaps, after)
    new = {name: F.when(left.gaps == 0, second).otherwise(first), "key": F.xxhash64("key", n, left.gaps, closed)}
    if name == "a":
        new["b"] = F.when((left.gaps > 0) & (left.gaps < s.gaps), second).otherwise(F.col("b"))
    return dealt.select(*[new[c].alias(c) if c in new else F.col(c) for c in rows.columns])


def stretch(words: Column, gaps: Column, extra: Column) -> Column:
    return F.struct(words.alias("words"), gaps.alias("gaps"), extra.alias("extra"))


def near_by_gaps(texts: DataFrame, late: DataFrame, gaps: int) -> DataFrame:
    """``id`` of the lines in ``late`` that equal an earlier line of ``texts`` but for ``gaps`` words, and that line as ``near``.

    No line in ``late`` may have an earlier one that differs by fewer words.  So
    two near lines need each of their gaps: they differ in every stretch with a
    gap, and no gap is empty in both.  Keys under which no two lines do so are left out.
    """
    long = texts.where(F.size("words") >= gaps * WORDS_PER_EDIT).join(
        late.select(F.col("id").alias("of"), F.lit(True).alias("late")), F.col("id") == F.col("of"), "left")
    # numbers are cut and hashed faster than words
    rows = long.select("id", F.coalesce("late", F.lit(False)).alias("late"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
                       F.explode(F.sequence(F.lit(0), F.lit(gaps))).alias("extra"))
    rows = rows.select("id", "late", F.xxhash64(F.size("words") + F.col("extra")).alias("key"),
                       stretch(F.col("words"), F.lit(gaps), F.col("extra")).alias("a"),
                       stretch(F.array().cast("array<bigint>"), F.lit(0), F.lit(0)).alias("b"))
    a, b = F.col("a"), F.col("b")
    halvings, found = FIRST_HALVINGS, []
    while True:
        for name in halvings:
            rows = halved(rows, name)
        held = rows.select("id", "late", "key", "a.gaps", "a.extra", b.gaps.alias("b_gaps"), b.extra.alias("b_extra"),
                           F.xxhash64(a.words).alias("in_a"), F.xxhash64(b.words).alias("in_b"))
        met = held.groupBy(F.col("key").alias("met")).agg(
            F.min("id").alias("near"), F.max(F.when(F.col("late"), F.col("id"))).alias("last"),
            F.min("extra").alias("least_a"), F.min("b_extra").alias("least_b"),
            (F.min("in_a") < F.max("in_a")).alias("differ_a"),
            ((F.max("b_gaps") == 0) | (F.min("in_b") < F.max("in_b"))).alias("differ_b")).where(
                "near < last and differ_a and differ_b").drop("differ_a", "differ_b")
        rows = checkpointed(rows.join(met, F.col("key") == F.col("met")).where(
            (F.col("id") <= F.col("last")) & (a.extra + F.col("least_a") <= a.gaps) & (b.extra + F.col("least_b") <= b.gaps)).select(
                "id", "late", "key", "a", "b", "near"))
        # lines with the same key have their gaps in the same places, so all of them are through at once
        open_ = (F.size(a.words) + a.extra > a.gaps) | (F.size(b.words) + b.extra > b.gaps)
        found.append(rows.where(~open_ & F.col("late") & (F.col("near") < F.col("id"))).select("id", "near"))
        rows = rows.where(open_).drop("near")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, found).groupBy("id").agg(F.min("near").alias("near"))
        halvings = HALVINGS


def coded(line: Column) -> Column:
    """``line`` with two characters, 40 bits of its hash, in place of each word."""
    code = F.transform(F.split(line, " "), lambda w: F.lpad(F.hex(
        F.xxhash64(w).bitwiseAND(F.lit(0x000FFFFF000FFFFF)) + F.lit(0x0001000000010000)), 16, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def nearest(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``hash`` of each line ``id`` in ``pairs`` within ``edits`` edits of its ``near``, that of the fewest, and the ``edits``.

    Edits are words added, left out or replaced.  Of equally near lines, the earliest is taken.
    """
    a, b = [texts.select(*[F.col(c).alias(f"{side}_{c}") for c in ("hash", "id", "initials", "code")]) for side in "ab"]
    # the first characters of words differ in no more places than the words, and are compared faster
    both = pairs.join(a, F.col("id") == F.col("a_id")).join(b, F.col("near") == F.col("b_id")).where(
        F.levenshtein("a_initials", "b_initials", edits) >= 0)
    # a word that is replaced changes two characters; exploded, the edits are computed once
    found = F.explode(F.array(F.ceil(F.levenshtein("a_code", "b_code", 2 * edits) / 2).cast("int")))
    shorter = F.least(F.length("a_initials"), F.length("b_initials")).alias("n")
    known = both.select(F.col("a_hash").alias("hash"), "near", shorter, found.alias("edits")).where(
        (F.col("edits") > 0) & (F.col("n") >= F.col("edits") * WORDS_PER_EDIT))
    return known.groupBy("hash").agg(F.min(F.struct("edits", "near")).alias("best")).select("hash", "best.near", "best.edits")


def similar_lines(lines: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """``hash`` of each different line that is near an earlier one, with that line's place as ``near``, and ``edits``.

    ``known`` has the ``hash`` and ``keys`` of ``lines``.
    """
    keys = known.select("hash", F.explode("keys").alias("key")).where("key is not null")
    met = checkpointed(keys.groupBy(F.col("key").alias("met")).agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where(
        "a < b").select("met"))
    shared = checkpointed(keys.join(sent_if_small(met), F.col("key") == F.col("met"), "left_semi").distinct())
    some = checkpointed(shared.select(F.col("hash").alias("of")).distinct())
    initials = F.regexp_replace("line", "([^ ])[^ ]* ?", "$1").alias("initials")
    texts = checkpointed(lines.join(sent_if_small(some), F.col("hash") == F.col("of"), "left_semi").groupBy("hash").agg(
        F.min("place").alias("id"), F.first("line").alias("line")).select(
            "hash", "id", "line", initials, coded(F.col("line")).alias("code")))

    # lines that share a key with few others are paired with them, the rest by their gaps
    common = checkpointed(shared.groupBy(F.col("key").alias("common")).count().where(F.col("count") > COMPARED).select("common"))
    members = shared.join(texts.select(F.col("hash").alias("of"), "id"), F.col("hash") == F.col("of")).select("key", "id")
    members = checkpointed(members.join(sent_if_small(common), F.col("key") == F.col("common"), "left").select(
        "key", "id", F.col("common").isNotNull().alias("crowded")))
    few = members.where("not crowded")
    pairs = few.join(few.select(F.col("key").alias("met"), F.col("id").alias("near")),
                     (F.col("key") == F.col("met")) & (F.col("near") < F.col("id"))).select("id", "near")
    many = checkpointed(members.where("crowded").select(F.col("id").alias("of")).distinct())
    crowd = checkpointed(texts.join(sent_if_small(many), F.col("id") == F.col("of"), "left_semi").select(
        "id", F.split("line", " ").alias("words")))
    late = crowd.select("id")
    for gaps in range(1, edits + 1):
        found = checkpointed(near_by_gaps(crowd, late, gaps))
        late = late.join(found, "id", "left_anti")
        pairs = pairs.unionByName(found)
    return nearest(pairs.distinct(), texts, edits)


def near_duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = 2,
                         min_chars: int = 40) -> DataFrame:
    """Lines that nearly repeat an earlier one: ``doc_id``, ``line`` (from 0), and an earlier
    match as ``first_doc_id`` and ``first_line``, with the ``edits`` between the two in words.

    Earlier means a smaller document id, then a smaller line number.  Lines
    match if they are equal but for white space, or if at most ``edits`` words,
    and no more than one in five, are added, left out or replaced.  Lines under
    ``min_chars`` characters only match equal ones; blank lines are never
    reported.  Rows with a null id or text have no lines; rows that share an id
    are told apart by line number only, so that equal ones are one line.  The
    earlier line may itself repeat one before it, from which this line differs
    by more.  ``edits`` is 1 or 2.
    """
    if edits not in (1, 2):
        raise ValueError("edits must be 1 or 2")
    lines = lines_of(docs, doc_id, text).withColumn("hash", F.xxhash64("line"))
    folder = new_work_dir(docs.sparkSession, "lines")
    words = F.when(F.length("line") >= min_chars, F.split("line", " "))
    with_third_keys(lines.select("place", "hash", words.alias("words")), edits).write.parquet(f"{folder}/keys")
    known = docs.sparkSession.read.parquet(f"{folder}/keys")
    similar = checkpointed(similar_lines(lines, known, edits)).withColumnRenamed("hash", "of")
    places = known.select("place", "hash")
    repeated = places.groupBy(F.col("hash").alias("of")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    known = repeated.join(similar, "of", "left").where("first < last or near is not null").select(
        "of", F.coalesce("near", "first").alias("first"), F.coalesce("edits", F.lit(0)).alias("edits"))
    found = places.join(known, F.col("hash") == F.col("of")).where("place > first")
    line = lambda c: F.pmod(F.col(c), F.lit(PLACES).cast("decimal(11,0)"))
    doc = lambda c: F.floor((F.col(c) - line(c)) / F.lit(PLACES).cast("decimal(11,0)")).cast("long")
    return found.select(doc("place").alias(doc_id), line("place").cast("int").alias("line"),
                        doc("first").alias("first_doc_id"), line("first").cast("int").alias("first_line"), "edits")


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str = "n_chars",
                           **settings) -> DataFrame:
    """``docs`` without the lines that nearly repeat an earlier one; every document stays.

    A document all of whose lines go keeps an empty text.
    """
    of, gone = free_names(docs, "of", "gone")
    found = near_duplicate_lines(docs, doc_id, text, **settings).groupBy(F.col(doc_id).alias(of)).agg(
        F.collect_set("line").alias(gone))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(gone, i)), "\n")
    joined = docs.join(found, F.col(doc_id) == F.col(of), "left")
    cleaned = joined.withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(left))
    return cleaned.withColumn(n_chars, F.length(text).cast("long")).select(*docs.columns)


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that nearly repeats an earlier line, with that line's place."""
    return near_duplicate_lines(table(spark, root, "documents"))
