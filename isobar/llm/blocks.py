"""Comparing all members of a block with each other, however large the block is."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of one side of a comparison.
SIDE_ROWS = 8192


def deal(members: DataFrame, side_rows: int = SIDE_ROWS) -> DataFrame:
    """Assign the rows of (``block``, ``node``, …) to comparisons.

    A block above ``side_rows`` is dealt into sides; each two sides, and each side
    with itself, form a comparison, and a row is repeated for each of its own.
    """
    sizes = members.groupBy("block").agg(F.ceil(F.count("*") / side_rows).cast("int").alias("sides"))
    rows = members.join(sizes, "block").withColumn("side", F.pmod(F.xxhash64("node"), F.col("sides")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    rows = rows.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    # Small blocks share a task's call, so that their number costs little.
    lots = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lot = F.when(F.col("sides") == 1, F.pmod(F.xxhash64("block"), F.lit(lots))).otherwise(F.xxhash64("block", "low", "high"))
    return rows.withColumn("lot", lot).withColumn("large", F.col("sides") > 1).drop("sides", "other")


def compare_in_blocks(
    dealt: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray | None], pa.Table], schema: str
) -> DataFrame:
    """Run ``compare`` so that every two members of a block meet exactly once.

    ``dealt`` comes from :func:`deal`, with whatever the comparison needs added.
    ``compare`` gets a table and the row numbers of one side, and of the other side
    or None where a side is compared with itself.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = np.stack([table[c].to_numpy() for c in ("block", "low", "high")])
        order = np.lexsort(keys[::-1])
        keys, side = keys[:, order], table["side"].to_numpy()[order]
        cuts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
        done = []
        for a, b in zip(cuts, cuts[1:]):
            own = order[a:b]
            if keys[1, a] == keys[2, a]:
                done.append(compare(table, own, None))
            else:
                first = side[a:b] == keys[1, a]
                done.append(compare(table, own[first], own[~first]))
        return pa.concat_tables(done)

    return dealt.groupBy("lot", "large").applyInArrow(run, schema)


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row of its component under the links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], least)
        np.minimum.at(after, label[b], least)
        after = after[after]
        if (after == label).all():
            break
        label = after
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return label
