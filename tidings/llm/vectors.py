"""Vectors in Arrow batches, and which rows of a vector table can take part in a computation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups in which the partial results of all partitions are added up before they reach the driver.
SLOTS = 16


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def comparable(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null, has only finite entries and has the table's usual length.

    The usual length is the most frequent one above 0, the smaller one if two tie."""
    finite = df.where(F.forall(column, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf"))) & (F.size(column) > 0))
    usual = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return finite.where(F.size(column) == (usual.length if usual else 0))


def summed(df: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``of(rows)`` over all batches of a vector column; None for an empty table.

    Every partition adds up its own batches, Spark adds up the partitions in a
    few groups, and the driver gets one matrix for each group."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch[column]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"slot": [TaskContext.get().partitionId() % SLOTS], "kind": [total.dtype.str], "total": [total.tobytes()], "rows": [len(total)]})

    def add(group: pa.Table) -> pa.Table:
        return group.slice(0, 1).set_column(2, "total", pa.array([_sum(group).tobytes()], pa.binary()))

    schema = "slot long, kind string, total binary, rows long"
    parts = df.select(column).mapInArrow(partial, schema).groupBy("slot").applyInArrow(add, schema).toArrow()
    return _sum(parts).reshape(parts["rows"][0].as_py(), -1) if parts.num_rows else None


def _sum(parts: pa.Table) -> np.ndarray:
    return np.sum([np.frombuffer(t.as_py(), k.as_py()) for t, k in zip(parts["total"], parts["kind"], strict=True)], axis=0)
