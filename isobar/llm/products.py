"""Inner products of whole-number vectors, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of the two blocks that meet in one task; their memory doesn't depend on the tables.
ASKING_ROWS, SEARCHED_ROWS = 2048, 8192


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component ``x`` as floor(scale * x); null for vectors that are null or hold null or non-finite components."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def distinct_vectors(rows: DataFrame, keys: list[str], n_ids: int) -> DataFrame:
    """Rows with equal ``keys`` as one, with the ``n_ids`` least ``vec_id`` of them in ``ids``.

    However many copies a vector has, only so many can be among the best of anything.
    """
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(F.col("place") <= n_ids)
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists of whole numbers as the rows of a matrix."""
    values = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), len(values) // max(1, len(column)))


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in double precision if all their inner products are exact in it, else in long integers."""
    largest = max(max(1, int(np.abs(m).max(initial=0))) for m in matrices)
    fits = matrices[0].shape[1] * largest**2 < 2**53
    return [m.astype(np.float64) if fits else m for m in matrices]


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, highest first, ties to the first position."""
    found = np.arange(len(scores))
    if len(scores) > n:
        found = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return found[np.argsort(-scores[found], kind="stable")[:n]]


class Ids:
    """The ids of each row of a block, several where vectors are equal."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        self.flat, self.ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.first = self.flat[self.ends[:-1]]

    def best(self, rows: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` best ids of some rows with their scores, ties to the least id."""
        ids = np.concatenate([self.flat[self.ends[r] : self.ends[r + 1]] for r in rows]) if len(rows) else self.flat[:0]
        scores = np.repeat(scores, (self.ends[1:] - self.ends[:-1])[rows])
        order = np.lexsort((ids, -scores))[:n]
        return ids[order], scores[order].astype(np.int64)


def meet(asking: DataFrame, searched: DataFrame, function: Callable[[pa.Table, pa.Table], dict], schema: str) -> DataFrame:
    """Run a function on every block of ``asking`` with every block of ``searched``.

    Both hold a ``vector``; only vectors of equal length meet. ``block`` numbers the
    blocks of the searched rows, alike for the same table; where ``asking`` has a column
    ``blocks``, its rows meet those alone. The function returns columns by name.
    """
    parts, blocks = (max(1, -(-df.count() // rows)) for df, rows in ((asking, ASKING_ROWS), (searched, SEARCHED_ROWS)))
    own = lambda n: F.pmod(F.xxhash64("vector"), F.lit(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    chosen = F.col("blocks") if "blocks" in asking.columns else every(blocks)
    one = asking.withColumn("part", own(parts)).withColumn("block", F.explode(chosen)).drop("blocks")
    other = searched.withColumn("block", own(blocks)).withColumn("part", F.explode(every(parts)))
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(one, other), schema=columns) if one.num_rows and other.num_rows else columns.empty_table()

    keys = [F.size("vector").alias("length"), "part", "block"]
    return one.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInArrow(run, schema)
