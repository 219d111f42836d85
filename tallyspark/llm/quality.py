"""A quality classifier learned from trusted good texts and unlabelled web text.

No text is taken to be bad.  A small network minimises the non-negative
unbiased risk of positive-unlabelled learning, given the share of good texts
in the unlabelled ones, which is itself estimated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import fold, labelled_sample, map_texts, table

find_words = re.compile(r"\w+").findall
count_upper = re.compile(r"[^\W\d_a-zß-öø-ÿ]").findall


def features(text: str) -> list[float]:
    """Shape of a text: lengths, and shares of signs, repeats and word kinds."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n, chars = max(len(words), 1), max(len(text), 1)
    kinds = len(set(words))
    letters = sum(map(len, find_words(text)))
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(words)), np.log1p(chars / n), np.log1p(chars / max(len(lines), 1)),
        kinds / n ** 0.9, pairs / n, len(set(lines)) / max(len(lines), 1), letters / chars,
        sum(map(text.count, "#*$%&")) / chars * 10, (text.count("|") + text.count("<") + text.count(">")) / n,
        text.count("!") / n, len(count_upper(text)) / chars, sum(map(text.count, "0123456789")) / chars,
        (text.count(".") + text.count(",")) / n, sum(len(w) < 4 for w in words) / n, float(not words)]


@dataclass
class Network:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def raw(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.tanh(z @ a + b)
        return hidden, hidden @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(self.inputs(x))[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 24,
             passes: int = 40, seed: int = 7) -> Network:
    """Minimise the non-negative risk; with ``prior`` None, tell good from unlabelled texts.

    The risk of calling bad what is good is known from the good texts; taking
    it off the unlabelled texts' risk leaves the bad texts' risk, which can't
    be negative: where a batch makes it so, the step goes the other way.
    """
    random = np.random.default_rng(seed)
    both = np.concatenate([good, unlabelled])
    net = Network(both.mean(0), both.std(0) + 1e-6, [
        random.normal(0, 0.4, (both.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.2, hidden), np.zeros(1)])
    p, u = net.inputs(good), net.inputs(unlabelled)
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    step, size = 0, 512
    batches = max(1, -(-max(len(p), len(u)) // size))
    for _ in range(passes):
        for at in range(batches):
            i, j = random.integers(0, len(p), size), random.integers(0, len(u), size)
            z = np.concatenate([p[i], u[j]])
            h, out = net.raw(z)
            s = _sigmoid(out)
            if prior is None:
                slope = np.r_[s[:size] - 1, s[size:]] / size
            else:
                # logistic loss; its slope is s - 1 for "good" and s for "bad"
                bad_risk = np.logaddexp(0, out[size:]).mean() - prior * np.logaddexp(0, out[:size]).mean()
                as_bad = np.r_[-prior * s[:size], s[size:]] / size
                as_good = np.r_[prior * (s[:size] - 1), np.zeros(size)] / size
                slope = as_good + as_bad if bad_risk >= 0 else -as_bad
            back = np.outer(slope, net.weights[2]) * (1 - h * h)
            step += 1
            rate = 0.005 * (1 - step / (passes * batches + 1))
            for k, g in enumerate((z.T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()]))):
                g = g + 1e-5 * net.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                net.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return net


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, slack: float = 0.01) -> float:
    """Share of good texts among the unlabelled, from scores that tell the two apart.

    Above a threshold that few bad texts reach, the unlabelled texts' share is
    the good texts' share times the prior; the smallest such ratio estimates it.
    """
    cuts = np.quantile(good, np.linspace(0, 0.9, 91))
    above = [((good >= c).mean(), (unlabelled >= c).mean()) for c in cuts]
    return float(np.clip(min((u + slack * (1 - g)) / g for g, u in above), 0.02, 0.98))


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          max_good: int = 20_000, max_unlabelled: int = 20_000) -> tuple[Network, float] | None:
    """The classifier and the estimated prior; None without any good or any unlabelled text.

    It learns from at most ``max_good`` texts labelled 1 and ``max_unlabelled``
    texts drawn from all of ``docs``, both picked by a hash of their ids.
    """
    every = docs.select(doc_id).withColumn("drawn", F.lit(0))
    parts = [labelled_sample(docs, labels.where(F.col(label) == 1), label, doc_id, text, max_good),
             labelled_sample(docs, every, "drawn", doc_id, text, max_unlabelled)]
    good, unlabelled = (np.array([r.x for r in map_texts(p, "text", [], _features, "x array<double>")
                                  .orderBy(F.hash("x"), "x").collect()]) for p in parts)
    if not len(good) or not len(unlabelled):
        return None
    apart = fit_risk(good, unlabelled, None, passes=15)
    prior = estimate_prior(apart.score(good), apart.score(unlabelled))
    return fit_risk(good, unlabelled, prior), prior


def _features():
    return lambda texts: [[features(t or "") for t in texts]]


def score_quality(docs: DataFrame, learned: tuple[Network, float] | None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, of every row of ``docs``.

    Null texts are judged as empty ones.  Where nothing could be learned every score is 0.5.
    """
    def prepare():
        if learned is None:
            return lambda texts: [[0.5] * len(texts)]
        return lambda texts: [learned[0].score(np.array([features(t or "") for t in texts]))]
    return map_texts(docs, text, [doc_id], prepare, "score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three of four folds of the labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = score_quality(docs, learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))
