"""Fill-in-the-middle training texts: a document's middle is moved behind its end.

One match of a repeated group runs over the whole text and remembers where each
repetition ended.  That gives the number of units and, by their numbers, the
places of both cuts, without a loop over the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import table
from tallyspark.session import ship_package

#: A unit is a word with the white space before it, or white space at the end.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*")

#: A match keeps some memory for every unit, so a longer text is matched in stretches
#: of so many characters, each up to the end of a unit.
STRETCH = 2_000_000
STRETCHES = regex.compile(rf"(?s).{{1,{STRETCH}}}+[\x20\x09-\x0D]*+[^\x20\x09-\x0D]*+")

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends."""
    if len(text) <= STRETCH:
        return UNITS.fullmatch(text).ends(1)
    return [found.start() + end for found in STRETCHES.finditer(text) for end in UNITS.fullmatch(found[0]).ends(1)]


def rearranged(text: str, draws: list[int], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters before the middle and in it, and the output, for a text and its four draws."""
    ends = [0, *unit_ends(text)]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted(ends[d % (n + 1)] for d in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``rate`` percent of the texts are rearranged, and of these ``suffix_first``
    percent have the suffix first (form ``spm``, else ``psm``).  The draws hang
    on ``seed`` and the id alone, so reruns agree and rows that share an id are
    cut at the same draws.  A null id draws like an empty one.  Texts that are
    null (taken as empty), empty, or that hold one of the marks stay as they
    are (``plain``, without cuts).  Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, digests in parts:
            rows = [rearranged(t or "", [int(d[i:i + 8], 16) for i in (0, 8, 16, 24)], rate, suffix_first)
                    for t, d in zip(texts, digests)]
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    return docs.select(F.col(doc_id), rearrange(F.col(text).cast("string"), digest).alias("made")).select(doc_id, "made.*")


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, and digests of its rearranged and its restored text."""
    made = fill_in_middle(table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
