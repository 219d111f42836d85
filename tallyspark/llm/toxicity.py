"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over terms that occur more often in toxic examples.
An inverted index of the examples, in blocks with each term's largest weight
per block, finds the examples of highest cosine exactly: blocks are scored in
the order of their bounds until no other block can hold a nearer example.
The neighbours vote with their similarity, and votes are calibrated on the
examples themselves, each judged by the others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import fold, labelled_sample, map_texts, table
from tallyspark.session import ship_package

STEM_LETTERS = 5
BLOCK = 64

find_words = re.compile(r"\w+").findall


def terms(text: str) -> dict[str, int]:
    """Words of ``text`` with their counts, and stems that several words share.

    A stem counts once two different words begin with it and at least one word
    in 250 does; inflected and compound insults show in this way.
    """
    found = Counter(find_words(text.lower()))
    total = sum(found.values())
    kinds: Counter = Counter()
    uses: Counter = Counter()
    for word, n in found.items():
        if len(word) > STEM_LETTERS:
            kinds[word[:STEM_LETTERS]] += 1
            uses[word[:STEM_LETTERS]] += n
    found.update({stem + "-": uses[stem] for stem, n in kinds.items() if n > 1 and 250 * uses[stem] >= total})
    return found


def toxic_terms(sample: DataFrame, max_terms: int, min_texts: int = 5) -> dict[str, float]:
    """Inverse document frequency of the terms that mark toxic texts.

    A term marks them if it occurs in at least ``min_texts`` of them and in a
    share at least five times as large as among other texts.
    """
    ship_package(sample.sparkSession)

    def count(batches):
        import pyarrow as pa
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                (toxic if label else clean).update(terms(text or "").keys())
        names = list(toxic)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names + list(clean), pa.string()),
             pa.array([toxic[t] for t in names] + [0] * len(clean), pa.int64()),
             pa.array([0] * len(names) + list(clean.values()), pa.int64())], names=["term", "toxic", "clean"])

    n = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    counts = (sample.select("text", "label").mapInArrow(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= min_texts)
                     & (F.col("toxic") * max(n_clean, 1) >= 5 * (F.col("clean") + 1) * max(n_toxic, 1))))
    top = counts.orderBy(F.desc("toxic"), "term").limit(max_terms).collect()
    return {r.term: 1 + math.log((n_toxic + n_clean) / (r.toxic + r.clean)) for r in top}


@dataclass
class Examples:
    """Block-max inverted index of labelled vectors, with what calibrates their votes."""

    idf: dict[str, float]
    neighbours: int = 15
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    postings: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    bounds: dict[str, np.ndarray] = field(default_factory=dict)
    steps: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    without_terms: float = 0.0

    def vector(self, text: str) -> dict[str, float]:
        """Unit TF-IDF vector over the known terms; empty for a text that has none."""
        found = {t: (1 + math.log(n)) * self.idf[t] for t, n in terms(text).items() if t in self.idf}
        norm = math.sqrt(sum(w * w for w in found.values()))
        return {t: w / norm for t, w in found.items()}

    def index(self, vectors: list[dict[str, float]], labels: list[int]) -> None:
        # examples with the same leading terms share blocks, which keeps the bounds tight
        order = sorted(range(len(vectors)), key=lambda i: sorted(vectors[i], key=lambda t: (-vectors[i][t], t)))
        self.labels = np.array([labels[i] for i in order], float)
        blocks = -(-len(order) // BLOCK)
        lists: dict[str, list[tuple[int, float]]] = {}
        for at, i in enumerate(order):
            for term, weight in vectors[i].items():
                lists.setdefault(term, []).append((at, weight))
        for term, entries in lists.items():
            at, weight = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
            self.bounds[term] = np.zeros(blocks)
            np.maximum.at(self.bounds[term], at // BLOCK, weight)
            self.postings[term] = at, weight, np.searchsorted(at, np.arange(blocks + 1) * BLOCK)
        self.vectors = [vectors[i] for i in order]

    def nearest(self, query: dict[str, float], without: int = -1) -> list[tuple[float, int]]:
        """Similarity and position of the nearest examples, best first, equal ones by position."""
        known = [(t, w) for t, w in query.items() if t in self.postings]
        if not known:
            return []
        bound = sum(w * self.bounds[t] for t, w in known)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == self.neighbours and bound[block] < best[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, w in known:
                at, weight, starts = self.postings[term]
                part = slice(starts[block], starts[block + 1])
                scores[at[part] - block * BLOCK] += w * weight[part]
            best += [(s, block * BLOCK + i) for i, s in enumerate(scores.tolist())
                     if s > 0 and block * BLOCK + i != without]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:self.neighbours]
        return best

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic examples among ``near``, weighted by similarity."""
        return sum(s * self.labels[i] for s, i in near) / sum(s for s, _ in near) if near else 0.0

    def calibrate(self) -> None:
        """Learn how often a vote is right, rising with the vote (isotonic regression)."""
        votes = sorted((self.vote(self.nearest(v, i)), y) for i, (v, y) in enumerate(zip(self.vectors, self.labels)))
        pools: list[list[float]] = []
        for vote, y in votes:
            pools.append([vote, y, 1])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                v, s, n = pools.pop()
                pools[-1] = [(pools[-1][0] * pools[-1][2] + v * n) / (pools[-1][2] + n), pools[-1][1] + s, pools[-1][2] + n]
        if pools:
            self.steps = np.array([p[0] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])
        del self.vectors

    def judge(self, text: str | None) -> tuple[float, list[str], int]:
        """Probability that ``text`` is toxic, the terms that speak for it, and its nearest example's label count."""
        query = self.vector(text or "")
        near = self.nearest(query)
        if not near:
            return self.without_terms, [], 0
        score = float(np.interp(self.vote(near), *self.steps))
        return score, sorted(query, key=lambda t: (-query[t], t))[:10], int(sum(self.labels[i] for _, i in near))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
          max_examples: int = 20_000, max_terms: int = 4_000) -> Examples:
    """Index at most ``max_examples`` labelled texts over at most ``max_terms`` terms."""
    sample = labelled_sample(docs, labels, label, doc_id, text, max_examples)
    examples = Examples(toxic_terms(sample, max_terms))
    sent = sample.sparkSession.sparkContext.broadcast(examples)

    def vectors(batches):
        import pyarrow as pa
        kind = pa.map_(pa.string(), pa.float64())
        for batch in batches:
            found = [list(sent.value.vector(t or "").items()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, kind), batch.column(1)], names=["vector", "label"])

    found = sample.select("text", "label").mapInArrow(vectors, "vector map<string,double>, label int")
    marked = found.where(F.size("vector") > 0).orderBy(
        "label", F.xxhash64(F.array_sort(F.map_entries("vector")))).collect()
    plain = {r.label: r["count"] for r in found.where(F.size("vector") == 0).groupBy("label").count().collect()}
    examples.index([dict(sorted(r.vector.items())) for r in marked], [r.label for r in marked])
    examples.calibrate()
    examples.without_terms = plain.get(1, 0) / (sum(plain.values()) + 1)
    return examples


def _judge(examples):
    return lambda: lambda texts: zip(*(examples.value.judge(t) for t in texts))


def score_toxicity(docs: DataFrame, examples: Examples, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score``, ``evidence`` and ``toxic_neighbours`` of every row of ``docs``.

    ``score`` is the probability that the text is toxic.  ``evidence`` lists
    the terms it shares with toxic examples.  Texts without such a term, null
    and empty ones among them, get the share of toxic examples without one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(examples)
    return map_texts(docs, text, [doc_id], _judge(sent), "score double, evidence array<string>, toxic_neighbours int")


def without_toxic(docs: DataFrame, examples: Examples, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(examples)

    def prepare():
        return lambda texts: [[sent.value.judge(t)[0] < threshold for t in texts]]
    return map_texts(docs, text, docs.columns, prepare, "clean boolean", where="clean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = score_toxicity(docs, learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "toxic_neighbours")
