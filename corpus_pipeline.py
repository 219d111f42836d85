"""From raw documents to token ids: drop toxic texts, repeated lines and near
copies, mix the sources to their target weights, and encode.

Each stage is a function of ``(spark, docs, root)`` that works on what the
stage before has kept; ``run`` writes each result and reads it back, so a
stage that fails can be repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bpe import encode_texts
from tallyspark.llm.common import free_names, table
from tallyspark.llm.line_dedup import without_repeated_lines
from tallyspark.llm.mixing import mixed_documents
from tallyspark.llm.simhash import simhash_components
from tallyspark.llm.toxicity import learn, without_toxic
from tallyspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the labelled examples nearest to them don't mark as toxic."""
    examples = learn(table(spark, root, "documents"), table(spark, root, "labels"))
    return without_toxic(docs, examples)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier line of any document."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group whose fingerprints differ in at most two bits."""
    found = simhash_components(docs, shingle_words=3, max_bits=2)
    (name,) = free_names(docs, "later")
    later = found.where("doc_id > component_id").select(F.col("doc_id").alias(name))
    return docs.join(later, F.col("doc_id") == F.col(name), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the order of a schedule that holds the sources near their weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, keep=["doc_id", "source"])


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the encoded documents."""
    docs = table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
