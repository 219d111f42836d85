"""Reducers that a user writes in Python, without gathering a group in one task.

A reducer folds values into a small state.  Every task folds the values it
holds, per group; only the states are shuffled and merged, first those of
neighbouring tasks and then the rest, so a group with most of the rows costs
no task more than its share.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.session import ship_package

#: A task hands on its states once it holds so many groups.
HELD_GROUPS = 50_000

#: States of a group are merged in so many parts before the last merge.
SLOTS = 64


@dataclass(frozen=True)
class FoldReducer:
    """A user's own reducer of a group's non-null values, taken as doubles.

    ``start()`` gives an empty state, ``add(state, values)`` the state after an
    array of values, ``merge(a, b)`` the state of both, and ``finish(state)``
    the group's result as a float or None.  Groups without values get null.
    States must pickle and should stay small; a ``Counter`` of the values is
    one for any reducer that needs them all.
    """
    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float | None]
    name: str = "user"


def fold_groups(df: DataFrame, keys: Sequence[str], value: str, reducer: FoldReducer, name: str) -> DataFrame:
    """``keys`` and the result of ``reducer`` over ``value`` as column ``name``."""
    import pyarrow as pa
    ship_package(df.sparkSession)
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    key_fields = rows.select(*keys).schema.fields
    state_schema = T.StructType([*key_fields, T.StructField("_slot", T.IntegerType()),
                                 T.StructField("_state", T.BinaryType())])

    def fold(batches):
        held: dict[tuple, Any] = {}
        types: list[pa.DataType] = []

        def states():
            columns = [pa.array([k[i] for k in held], t) for i, t in enumerate(types)]
            slot = TaskContext.get().partitionId() % SLOTS
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([slot] * len(held), pa.int32()),
                 pa.array([pickle.dumps(s) for s in held.values()], pa.binary())], names=[*keys, "_slot", "_state"])

        for batch in batches:
            types = [batch.schema.field(k).type for k in keys]
            grouped = pa.Table.from_batches([batch]).group_by(keys).aggregate([("_x", "list")])
            values = grouped.column("_x_list").combine_chunks()
            for i, key in enumerate(zip(*(grouped.column(k).to_pylist() for k in keys))):
                state = held[key] if key in held else reducer.start()
                held[key] = reducer.add(state, values[i].values.to_numpy(zero_copy_only=False))
            if len(held) >= HELD_GROUPS:
                yield states()
                held.clear()
        if held:
            yield states()

    def merged(table: pa.Table):
        state = reducer.start()
        for other in table.column("_state"):
            state = reducer.merge(state, pickle.loads(other.as_py()))
        return state

    def merge_slot(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).drop_columns(["_state"])
        return first.append_column("_state", pa.array([pickle.dumps(merged(table))], pa.binary()))

    def finish(table: pa.Table) -> pa.Table:
        result = reducer.finish(merged(table))
        return table.slice(0, 1).select(keys).append_column(
            name, pa.array([None if result is None else float(result)], pa.float64()))

    partial = rows.mapInArrow(fold, state_schema).groupBy(*keys, "_slot").applyInArrow(merge_slot, state_schema)
    return partial.groupBy(*keys).applyInArrow(finish, T.StructType([*key_fields, T.StructField(name, T.DoubleType())]))
