"""Language identification by compression.

Each language has a raw-content Zstandard dictionary of its own text.  A text
compresses best with the dictionary of the language it is written in.  Texts
are compressed in pieces, so that a long text can't serve as its own
dictionary and every part of it counts.
"""

from __future__ import annotations

import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import fold, map_texts, table

PIECE_BYTES = 2048

#: Matches from four bytes on, searched lazily: short matches are what tells languages apart.
SETTINGS = {"window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 3, "min_match": 4,
            "strategy": zstandard.STRATEGY_LAZY, "write_content_size": 0, "write_dict_id": 0}

UNDETERMINED = "und"

has_letter = regex.compile(r"\p{L}").search


def training_samples(docs: DataFrame, text: str, lang: str, passages: int, passage_chars: int) -> DataFrame:
    """At most ``passages`` passages for each language, from different texts and at
    places that depend on the texts alone: columns ``lang`` and ``passage``."""
    spot = F.xxhash64(text)
    start = 1 + F.pmod(spot, F.greatest(F.length(text) - passage_chars, F.lit(1)))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("spot", "passage"))
    return (docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang).alias("lang"), spot.alias("spot"),
                    F.substring(F.col(text), start, F.lit(passage_chars)).alias("passage"))
            .withColumn("nth", first).where(F.col("nth") <= passages).select("lang", "passage"))


def _scorer(samples: dict[str, bytes], min_margin: float):
    def prepare():
        settings, coders = zstandard.ZstdCompressionParameters(**SETTINGS), []
        for name, content in sorted(samples.items()):
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=settings)
            coders.append((name, zstandard.ZstdCompressor(dict_data=d, compression_params=settings).compress))

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not text or not coders or not has_letter(text):
                return UNDETERMINED, 0.0, False
            data = text.lower().encode("utf-8", "surrogatepass")
            pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = sorted((sum(len(coder(p)) for p in pieces), name) for name, coder in coders)
            if len(sizes) == 1:
                return sizes[0][1], 1.0, True
            margin = 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], min(1.0, 0.5 + margin / (4 * min_margin)), margin >= min_margin

        return lambda texts: zip(*map(judge, texts))
    return prepare


def identify_languages(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       lang: str = "lang", passages: int = 48, passage_chars: int = 2000,
                       min_margin: float = 0.01) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``certain`` of every row of ``docs``.

    The dictionaries hold up to ``passages`` passages of ``passage_chars``
    characters per language of ``labelled``.  ``certain`` is false where the
    two best languages compress the text within ``min_margin`` of each other;
    there ``score`` is below 0.75.  Texts that are null or have no letter are
    ``und`` with score 0, and so is everything if nothing is labelled.
    """
    samples: dict[str, bytes] = {}
    for row in training_samples(labelled, text, lang, passages, passage_chars).collect():
        samples[row.lang] = samples.get(row.lang, b"") + row.passage.lower().encode("utf-8")
    return map_texts(docs, text, [doc_id], _scorer(samples, min_margin),
                     "lang_pred string, score double, certain boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out: Column = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
