"""Exact top-k search by inner product, in three phases with a uniform threshold.

A score is the sum of partial scores over slices of the coordinates, each of which
ranks all vectors in a list of its own:

1. For each query, every block of vectors gathers the heads of its lists and adds up the
   scores of what they hold. No vector below the heads can score more than the sum of
   the heads' last entries.
2. The k-th best score so far, over all blocks, is a safe cutoff. It goes back to those
   blocks alone whose remaining vectors could still reach it. There, any vector with
   such a score has at least an equal share of it in one slice, so the entries at or
   above that share suffice.
3. The scores of these are resolved exactly, and the best of all blocks are merged.

Components are whole numbers (:func:`isobar.llm.products.whole_numbers`), so scores are
exact and ties are real; they go to the least id. Equal vectors are searched once.
Vectors that are null or hold null or non-finite components, and rows without an id,
take no part; only vectors of equal length are compared. Of queries that share an id,
the one with the least vector is answered. Empty tables give an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.products import Ids, best, distinct_vectors, exact, matrix, meet, whole_numbers
from isobar.session import save

SLICES = 2
#: Entries of each list that the first phase gathers.
HEAD_ROWS = 128
#: Queries of a block that are scored at once.
BATCH_QUERIES = 256


def _partial_scores(asking: pa.Table, searched: pa.Table):
    """For a few queries at a time: their first row, and the scores of all vectors in each slice."""
    queries, vectors = exact(matrix(asking["vector"]), matrix(searched["vector"]))
    slices = np.array_split(np.arange(queries.shape[1]), SLICES)
    for start in range(0, len(queries), BATCH_QUERIES):
        some = queries[start : start + BATCH_QUERIES]
        yield start, np.stack([some[:, s] @ vectors[:, s].T for s in slices])


def top_k(queries: DataFrame, vectors: DataFrame, k: int, scale: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each query but its own: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` holds ``query_id`` and ``embedding``, ``vectors`` ``vec_id`` and ``embedding``.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding", scale).alias("vector"))
    # One more than k throughout, since a query may find itself.
    searched = save(distinct_vectors(vectors.dropna(), ["vector"], k + 1), "vectors")
    queries = queries.select(F.col("query_id").cast("long").alias("query_id"), whole_numbers("embedding", scale).alias("vector"))
    queries = save(queries.dropna().groupBy("query_id").agg(F.min("vector").alias("vector")), "queries")
    asking = save(queries.groupBy("vector").agg(F.min("query_id").alias("question")), "queries")

    def gather(asking: pa.Table, searched: pa.Table) -> dict:
        ids, found, unseen = Ids(searched["ids"]), [], []
        for _, scores in _partial_scores(asking, searched):
            rest = scores.shape[2] - HEAD_ROWS
            if rest > 0:
                heads = np.argpartition(scores, rest, axis=2)[:, :, rest:]
                unseen += np.take_along_axis(scores, heads[:, :, :1], axis=2).sum(axis=(0, 2)).astype(np.int64).tolist()
            else:
                heads = np.broadcast_to(np.arange(scores.shape[2]), scores.shape)
                unseen += [None] * scores.shape[1]
            for q in range(scores.shape[1]):
                rows = np.unique(heads[:, q])
                rows = rows[np.argsort(ids.first[rows])]
                total = scores[:, q, rows].sum(axis=0)
                top = best(total, k + 1)
                found.append(ids.best(rows[top], total[top], k + 1))
        return {"question": asking["question"], "block": np.full(len(found), searched["block"][0].as_py(), dtype=np.int32),
                "unseen": unseen, "ids": [f[0] for f in found], "scores": [f[1] for f in found]}

    def resolve(asking: pa.Table, searched: pa.Table) -> dict:
        ids, found, cutoffs = Ids(searched["ids"]), [], asking["cutoff"].to_pylist()
        for start, scores in _partial_scores(asking, searched):
            for q in range(scores.shape[1]):
                cutoff = cutoffs[start + q]
                rows = np.arange(scores.shape[2])
                if cutoff is not None:
                    rows = np.flatnonzero((scores[:, q] * SLICES >= cutoff).any(axis=0))
                rows = rows[np.argsort(ids.first[rows])]
                total = scores[:, q, rows].sum(axis=0)
                top = best(total, k + 1)
                found.append(ids.best(rows[top], total[top], k + 1))
        return {"question": asking["question"], "ids": [f[0] for f in found], "scores": [f[1] for f in found]}

    lists = save(meet(asking, searched, gather, "question long, block int, unseen long, ids array<long>, scores array<long>"), "lists")
    entries = lambda df: df.select("question", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    ranked = entries(lists).withColumn("rank", F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"))))
    cutoffs = ranked.where(F.col("rank") == k + 1).select("question", F.col("score").alias("cutoff"))
    checked = lists.join(cutoffs, "question", "left")
    # Null where a block has nothing unseen, or where fewer than k vectors are known.
    open_ = F.col("unseen").isNotNull() & F.coalesce(F.col("unseen") >= F.col("cutoff"), F.lit(True))
    again = checked.where(open_).groupBy("question").agg(F.collect_set("block").alias("blocks"), F.any_value("cutoff").alias("cutoff"))
    again = save(again.join(asking, "question"), "queries")
    resolved = meet(again, searched, resolve, "question long, ids array<long>, scores array<long>")
    merged = entries(checked.where(~open_)).union(entries(resolved))
    by_score = [F.desc("score"), F.col("vec_id")]
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("question").orderBy(*by_score))).where(F.col("rank") <= k + 1)
    answers = queries.join(asking, "vector").join(merged.drop("rank"), "question").where("vec_id != query_id")
    answers = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best other rows of the embeddings table for every row whose id is divisible by 20."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(table.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"), table, k=20, scale=64)
