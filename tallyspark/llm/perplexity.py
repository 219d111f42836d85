"""Quality rules with an n-gram perplexity band per language.

Spark counts the character n-grams of the whole corpus, each by itself, and
derives from the counts an interpolated Kneser-Ney model with three discounts
per order.  The probabilities of the most frequent n-grams are sent to the
tasks that read the texts; those of all others are joined to the texts that
hold them.  Texts whose perplexity is far outside the usual range of their
language, on either side, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import checkpointed, groups, map_texts, table
from tallyspark.session import ship_package

#: An n-gram is a 64-bit number of four UTF-16 units.  A character beyond U+FFFF has two
#: units, whose probabilities multiply to its own.
ORDER, BITS = 4, 16
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: At most so many n-grams, the most frequent, are sent to the tasks.
SENT_GRAMS = 4_000_000

#: A task hands its counts on when it holds so many different n-grams.
COUNTED_GRAMS = 4_000_000


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each unit of each text, and the number of units of each text.

    Each text is preceded by white space, so that its first characters have contexts too.
    """
    parts = [t.encode("utf-16-le", "surrogatepass") for t in texts]
    before = " ".encode("utf-16-le") * (ORDER - 1)
    unit = np.frombuffer(b"".join(before + p for p in parts), "<u2").astype(np.int64)
    gram = unit[ORDER - 1:].copy()
    for back in range(1, ORDER):
        gram |= unit[ORDER - 1 - back:len(unit) - back] << BITS * back
    lengths = np.array([len(p) // 2 for p in parts], np.int64)
    inside = np.ones(len(gram), bool)
    ends = np.cumsum(lengths + ORDER - 1)[:-1] - (ORDER - 1)
    for i in range(ORDER - 1):  # grams that end in the white space before the next text
        inside[ends + i] = False
    return gram[inside], lengths


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    gram, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(gram, kind="stable")
    gram, n = gram[order], n[order]
    start = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    return gram[start], np.add.reduceat(n, start)


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``gram`` and ``n`` over every character of every text of ``docs``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, texts in groups([t for t in batch.column(0).to_pylist() if t]):
                parts.append(np.unique(text_grams(texts)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > COUNTED_GRAMS:
                    parts = [_summed(parts)]
                    held = len(parts[0][0])
                if held > COUNTED_GRAMS // 2 and len(parts) == 1:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, parts[0])], names=["gram", "n"])
                    parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(parts))], names=["gram", "n"])

    return (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _discounts(level: DataFrame) -> list[float]:
    """What counts of one, two, and three or more lose to n-grams that were not seen."""
    kinds = dict(level.where("n <= 4").groupBy("n").count().collect())
    n = [max(1, kinds.get(i, 0)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), most) for i, most in ((1, 0.9), (2, 1.8), (3, 2.7))]


def kneser_ney(grams: DataFrame) -> list[DataFrame]:
    """For each order from 1: ``gram``, its count ``n``, its last unit's probability ``p`` after
    the others, and ``rest``, the share that the units not seen after them have together.

    ``grams`` has the n-grams of the highest order with their counts.  Lower
    orders count in how many different contexts an n-gram occurs.
    """
    levels = [grams]
    for k in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1))
        levels.insert(0, checkpointed(levels[0].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n"))))
    model = []
    for k, level in enumerate(levels):
        one, two, more = _discounts(level)
        context = F.shiftrightunsigned("gram", BITS) if k else F.lit(0).cast("long")
        # whole numbers are summed, so that reruns agree to the last digit
        sums = level.groupBy(context.alias("of")).agg(
            F.sum("n").alias("total"), (F.count_if(F.col("n") == 1) * one
                                        + F.count_if(F.col("n") == 2) * two + F.count_if(F.col("n") > 2) * more).alias("taken"))
        found = level.withColumn("context", context).join(sums, F.col("context") == F.col("of"))
        below = F.lit(1 / (1 << BITS))
        if k:
            shorter = model[-1].select(F.col("gram").alias("end"), F.col("p").alias("below"))
            found = found.join(shorter, F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1)) == F.col("end"))
            below = F.col("below")
        own = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        rest = F.col("taken") / F.col("total")
        model.append(checkpointed(found.select(
            "gram", "n", ((F.col("n") - own) / F.col("total") + rest * below).alias("p"), rest.alias("rest"))))
    return model


def _split(model: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """``model`` above and below the least power of two that at most ``most`` counts reach; None if all do."""
    power = F.floor(F.log2(F.col("n") + 0.5))  # half more keeps the logarithm of a power of two from falling below it
    sizes = dict(model.groupBy(power.alias("power")).count().collect())
    least = 0
    while sum(size for p, size in sizes.items() if p >= least) > most:
        least += 1
    if all(p >= least for p in sizes):
        return model, None
    return model.where(F.col("n") >= 1 << least), model.where(F.col("n") < 1 << least)


def base_counts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated passages, characters.

    A repeated line holds a word and equals an earlier line.  A repeated
    passage is a window of five words that occurs at least twice.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words), len(text))


def _repeated(words: list[bytes], size: int = 5) -> int:
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    edge = np.zeros(len(words) + 1, np.int64)
    for i, window in enumerate(windows):
        if (j := first.setdefault(window, i)) != i:
            edge[[i, j]] += 1
            edge[[i + size, j + size]] -= 1
    return int((np.cumsum(edge) > 0).sum())


def _scorer(sent):
    def score(texts: list[str | None]) -> list:
        known, log_p = sent.value
        texts = [t or "" for t in texts]
        sums, others, n_others = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, part in groups(texts):
            gram, lengths = text_grams(part)
            seen, log = np.zeros(len(gram), bool), np.zeros(len(gram))
            if len(known):
                at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                seen = known[at] == gram
                log = np.where(seen, log_p[at], 0.0)
            ends = np.r_[0, np.cumsum(lengths)]
            total = np.r_[0.0, np.cumsum(log)]
            sums.append(np.diff(total[ends]))
            others.append(gram[~seen])
            n_others.append(np.diff(np.r_[0, np.cumsum(~seen)][ends]))
        rest = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(n_others)), pa.int32()), pa.array(np.concatenate(others)))
        return [*zip(*map(base_counts, texts)), pa.array(np.concatenate(sums)), rest]
    return lambda: score


def text_scores(docs: DataFrame, text: str, keep: list[str], sent_grams: int = SENT_GRAMS) -> DataFrame:
    """``keep`` columns, the base counts and ``log_perplexity`` of every row of ``docs``."""
    spark = docs.sparkSession
    model = kneser_ney(checkpointed(count_grams(docs, text)))[-1]
    # In steps of 2**-24, sums are exact and don't depend on their order.
    log_p = F.round(F.log("p") * (1 << 24)) / (1 << 24)
    often, seldom = _split(model, sent_grams)
    found = often.select("gram", log_p.alias("log_p")).toPandas().sort_values("gram")
    sent = spark.sparkContext.broadcast((found["gram"].to_numpy(np.int64), found["log_p"].to_numpy(np.float64)))
    scores = map_texts(docs, text, keep, _scorer(sent), "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, n_chars long, log_p_sum double, others array<long>")
    total = F.col("log_p_sum")
    if seldom is not None:
        scores = checkpointed(scores.withColumn("row_number", F.monotonically_increasing_id()))
        others = scores.select(F.col("row_number").alias("of_row"), F.explode("others").alias("other"))
        sums = others.join(seldom.select("gram", log_p.alias("log_p")), F.col("other") == F.col("gram")).groupBy("of_row").agg(
            F.sum("log_p").alias("others_sum"))
        scores = scores.join(sums, F.col("row_number") == F.col("of_row"), "left")
        total = total + F.coalesce("others_sum", F.lit(0.0))
    return scores.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars",
                         F.try_divide(-total, F.col("n_chars")).alias("log_perplexity"))


def language_bands(scores: DataFrame, lang: str, width: float) -> DataFrame:
    """Lowest and highest usual ``log_perplexity`` of each language among texts that pass the base rules.

    The band reaches ``width`` times the interquartile range beyond the quartiles.
    """
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    q = scores.where("not base_failed").groupBy(F.col(lang).alias("of_lang")).agg(quartiles.alias("q"))
    reach = width * (F.col("q")[1] - F.col("q")[0])
    return q.select("of_lang", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  width: float = 2.0, spread: float = 2.0, sent_grams: int = SENT_GRAMS) -> DataFrame:
    """Counts, ``base_failed``, ``perplexity`` and ``kept`` of every row of ``docs``.

    The mean over a short text varies more, so a text of n characters may lie
    ``spread / sqrt(n)`` further outside its language's band.
    Null texts count as empty: they have no words, fail the base rules and have
    a null perplexity.  Rows with a null language share one band.  A language
    whose texts all fail the base rules has no band, and needs none.  At most
    ``sent_grams`` n-grams reach the driver and each task; results don't depend on it.
    """
    scores = checkpointed(text_scores(docs, text, [doc_id, lang], sent_grams).withColumn("base_failed", _base_failed()))
    bands = language_bands(scores, lang, width)
    chance = F.try_divide(F.lit(spread), F.sqrt(F.col("n_chars")))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low") - chance, F.col("high") + chance), F.lit(False))
    return scores.join(bands, F.col(lang).eqNullSafe(F.col("of_lang")), "left").select(
        doc_id, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), F.exp("log_perplexity").alias("perplexity"), "low", "high")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base rules and perplexity band applied to every document."""
    return quality_rules(table(spark, root, "documents"))
