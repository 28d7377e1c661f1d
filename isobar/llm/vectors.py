"""Near-duplicate embeddings through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction;
vectors close to a split go to both sides. Within the leaves all vectors are
compared, and every tree adds its links to the union. The upper splits are fitted on
a bounded sample (``SAMPLE_VECTORS``) and deal all vectors into buckets; each bucket
goes on splitting on its own rows. Vectors joined by any chain of links form a
component, in which every two vectors are then compared once, so link counts don't
depend on which tree found a link.

Equal vectors are compared once for all. Vectors that are null or zero or hold null
or non-finite components link with nothing, not even with equal ones; vectors of
different lengths are never compared. Repeated rows count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.blocks import compare_in_blocks, deal, least_linked
from isobar.llm.graph import components
from isobar.session import save

LEAST_COSINE = 0.95
TREES = 10
LEAF_VECTORS = 256
#: Share of a node's standard deviation, on either side of a split, that goes to both sides.
SPILL = 0.12
SAMPLE_VECTORS = 20_000
BUCKET_VECTORS = 16_384


def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def split(along: np.ndarray) -> tuple[float, float]:
    """Where to split, and how far from there a vector goes to both sides."""
    return float(np.median(along)), SPILL * float(along.std())


def fit_tree(sample: np.ndarray, depth: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """The upper splits of a tree as a heap of (direction, median, margin)."""
    nodes, parts = [], [sample]
    for _ in range(depth):
        following = []
        for part in parts:
            direction = random.standard_normal(sample.shape[1])
            middle, margin = split(part @ direction) if len(part) else (0.0, 0.0)
            nodes.append((direction, middle, margin))
            along = part @ direction
            following += [part[along <= middle], part[along > middle]]
        parts = following
    return nodes


def buckets(tree: list, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (vector, bucket) pairs to which a tree's upper splits lead."""
    who, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
    if not tree:
        return who, node
    directions = np.array([n[0] for n in tree])
    middle, margin = np.array([n[1] for n in tree]), np.array([n[2] for n in tree])
    for _ in range((len(tree) + 1).bit_length() - 1):
        along = np.einsum("ij,ij->i", vectors[who], directions[node])
        left, right = along <= middle[node] + margin[node], along > middle[node] - margin[node]
        who, node = np.concatenate([who[left], who[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return who, node


def leaves(vectors: np.ndarray, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Split rows on until each part is a leaf."""
    parts = [np.arange(len(vectors))]
    while parts:
        own = parts.pop()
        if len(own) <= LEAF_VECTORS:
            yield own
            continue
        along = vectors[own] @ random.standard_normal(vectors.shape[1])
        middle, margin = split(along)
        left, right = own[along <= middle + margin], own[along > middle - margin]
        if max(len(left), len(right)) > 0.9 * len(own):
            # Many equal projections: halve by rank, with the same overlap.
            order, half, spill = own[np.argsort(along, kind="stable")], len(own) // 2, len(own) // 20
            left, right = order[: half + spill], order[half - spill :]
        parts += [left, right]


def _forest_links(classes: DataFrame, dimension: int, n: int, least: float, seed: int) -> DataFrame:
    """Links (``a``, ``b``) found in the leaves: a star for each component of a leaf."""
    depth = max(0, int(np.ceil(np.log2(max(1, n) / BUCKET_VECTORS))))
    trees = [[]] * TREES
    if depth:
        picked = classes.where(F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(n)) < 2 * SAMPLE_VECTORS).limit(SAMPLE_VECTORS)
        sample = unit(picked.select("embedding").toArrow()["embedding"])
        trees = [fit_tree(sample, depth, np.random.default_rng((seed, t))) for t in range(TREES)]
    shared = classes.sparkSession.sparkContext.broadcast(trees)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit(batch.column("embedding"))
            for t, tree in enumerate(shared.value):
                who, node = buckets(tree, vectors)
                rows = batch.take(pa.array(who))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(who), t, dtype=np.int32)), pa.array(node), rows.column("node"), rows.column("embedding")],
                    ["tree", "bucket", "node", "embedding"],
                )

    def search(table: pa.Table) -> pa.Table:
        order = np.argsort(table["node"].to_numpy())
        nodes, vectors = table["node"].to_numpy()[order], unit(table["embedding"])[order]
        first, second = [], []
        for own in leaves(vectors, np.random.default_rng((seed, table["tree"][0].as_py(), table["bucket"][0].as_py()))):
            own = np.sort(own)
            start = least_linked(len(own), *np.nonzero(np.triu(vectors[own] @ vectors[own].T >= least, 1)))
            rest = start != np.arange(len(own))
            first.append(nodes[own[rest]])
            second.append(nodes[own[start[rest]]])
        return pa.table({"a": np.concatenate(first), "b": np.concatenate(second)})

    routed = classes.select("node", "embedding").mapInArrow(route, "tree int, bucket long, node long, embedding array<float>")
    return routed.groupBy("tree", "bucket").applyInArrow(search, "a long, b long").distinct()


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the least id reachable by links) and ``kept``
    (whether that is the vector itself).
    """
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<float>")
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    # Equal vectors have equal keys; a key of 128 bits is as good as the vector itself.
    rows = save(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")).withColumn(
            "same", F.when(F.coalesce(usable, F.lit(False)), F.md5(F.to_json(F.struct("embedding")).cast("binary")))
        ),
        "vectors",
    )
    classes = save(
        rows.where("same is not null").groupBy("same").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
        ).where("node is not null").withColumn("dimension", F.size("embedding")),
        "vectors",
    )
    links = spark.createDataFrame([], "a long, b long")
    for dimension, n in sorted(tuple(r) for r in classes.groupBy("dimension").count().collect()):
        links = links.union(_forest_links(classes.where(F.col("dimension") == dimension), dimension, n, least, seed))
    joined = save(components(links).withColumnRenamed("component", "block"), "vectors")

    def count(table: pa.Table, one: np.ndarray, other: np.ndarray | None) -> pa.Table:
        first, copies, nodes = unit(table["embedding"].take(pa.array(one))), table["copies"].to_numpy(), table["node"].to_numpy()
        second = first if other is None else unit(table["embedding"].take(pa.array(other)))
        across = one if other is None else other
        found = [np.zeros(len(one), dtype=np.int64), np.zeros(len(across), dtype=np.int64)]
        for a in range(0, len(one), 1024):
            linked = first[a : a + 1024] @ second.T >= least
            if other is None:
                linked[np.arange(len(linked)), np.arange(a, a + len(linked))] = False
            found[0][a : a + 1024] = linked @ copies[across]
            found[1] += copies[one[a : a + 1024]] @ linked
        if other is None:
            return pa.table({"node": nodes[one], "links": found[0]})
        return pa.table({"node": np.concatenate([nodes[one], nodes[other]]), "links": np.concatenate(found)})

    members = classes.join(joined, "node").select("block", "node", "copies", "embedding")
    links_of = compare_in_blocks(deal(members), count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.select("same", "node", "copies").join(joined, "node", "left").join(links_of, "node", "left")
    return rows.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("block", "node", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among all rows of the embeddings table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
