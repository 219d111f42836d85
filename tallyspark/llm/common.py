"""What several text operators share: passing texts through Python in Arrow
batches, reliable checkpoints, and the split of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.session import ensure_checkpoint_dir, ship_package

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handed to vectorised code in groups of about so many characters.
GROUP_CHARS = 2_000_000

#: A task holds the texts of about so many bytes, and what is computed from them, at once.
HELD_BYTES = 8_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """``df``, a checkpoint with one number a row, marked to be sent to all executors if it has at most ``most`` rows."""
    return F.broadcast(df) if df.count() <= most else df


def ranged(df: DataFrame, *order: str) -> DataFrame:
    """``df`` dealt out in ranges of ``order``, with each row's range number in ``part``.

    Kept as a checkpoint, since ranges are drawn from a sample: whoever numbers
    or sums rows across ranges needs the same ranges each time.
    """
    return checkpointed(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's text modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled rows, picked by a hash of their ids.

    The picked ids, bounded by ``limit``, are sent to the documents, which stay where they are.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    picked = known.orderBy(F.xxhash64(doc_id), doc_id, label).limit(limit)
    picked = picked.select(F.col(doc_id).alias("of"), F.col(label).cast("int").alias("label"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    return checkpointed(texts.join(F.broadcast(picked), F.col("id") == F.col("of")).select("text", "label"))


def map_texts(df: DataFrame, text: str, keep: list[str], prepare: Callable[[], Callable],
              ddl: str, where: str | None = None) -> DataFrame:
    """``keep`` columns of ``df`` beside the columns of ``ddl`` computed from ``text``.

    ``prepare()`` runs once per task and returns a function from a list of
    texts (null texts are None) to one sequence per column of ``ddl``.  With
    ``where``, only rows whose computed boolean column of that name is true
    stay, and no computed column is returned.  Only the columns asked for are read.
    """
    ship_package(df.sparkSession)
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    added = T._parse_datatype_string(ddl)
    out = T.StructType(kept.schema.fields + ([] if where else added.fields))
    source = df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)],
                       F.col(f"`{text}`").cast("string").alias("text"))
    types = [f.type for f in to_arrow_schema(added)]
    names, at = [f.name for f in out.fields], [f.name for f in added.fields].index(where) if where else -1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = prepare()
        for batch in (part for whole in batches for part in held_parts(whole)):
            columns = batch.columns[:-1]
            found = [v if isinstance(v, pa.Array) else pa.array(v, t)
                     for v, t in zip(score(batch.column(len(columns)).to_pylist()), types)]
            if where:
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(found[at])
            else:
                yield pa.RecordBatch.from_arrays([*columns, *found], names=names)

    return source.mapInArrow(run, out)


def held_parts(batch: pa.RecordBatch, size: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts whose texts, the last column, have about ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield batch.slice(start, end - start)


def groups(texts: list[str], size: int = GROUP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts in groups of about ``size`` characters, each with its first index."""
    first = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield first, texts[first:i + 1]
            first, total = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
