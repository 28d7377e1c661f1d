"""Joins documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

Documents with equal sets form one class and are compared once. Minima of the set
under random orders, taken four at a time, bring together the classes that may link:
two sets at the threshold miss each other with a chance below one in 100,000, more
similar ones hardly ever. Whole sets are then compared, block by block, through a
signature tree: its nodes hold the OR of their sets' token bitmaps and the range of
their sizes, and a traversal of the tree against itself drops each pair of nodes
whose greatest possible overlap is too small. What remains is counted exactly.

Words are runs of bytes other than white space, A-Z in lower case. A text with fewer
than five words has its whole sequence as its one shingle; null and empty texts have
none and link with nothing. Repeated rows are copies like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import words
from isobar.llm.blocks import compare_in_blocks, deal, least_linked
from isobar.llm.graph import components
from isobar.llm.tables import column, filled_text, map_batches
from isobar.session import save

#: Least similarity in percent.
LEAST_PERCENT = 75
BANDS, BAND_MINIMA = 32, 4
#: Share of equal minima below which two classes aren't compared: over five standard deviations under the threshold.
LEAST_EQUAL_MINIMA = 0.55
LEAF_SETS, FAN_OUT = 32, 8

_ORDERS = np.random.default_rng(5).integers(0, 2**63, BANDS * BAND_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least shingle under each of the random orders."""
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _ORDERS).min(axis=0), out=least)
    return words.mix(least)


def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per document: size and hash of its set, the keys of its bands and a byte of each minimum."""
    hashes, bounds = words.hash_words(filled_text(batch.column("text")))
    size, node, bands, sketch = [], [], [], []
    for a, b in zip(bounds, bounds[1:]):
        shingles = words.shingle_set(hashes[a:b])
        size.append(len(shingles))
        node.append(set_hash(shingles))
        if not len(shingles):
            bands.append(None)
            sketch.append(None)
            continue
        least = minima(shingles)
        keys = np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_MINIMA):
            keys = keys * words.BASE + least[k::BAND_MINIMA]
        bands.append(words.mix(keys).view(np.int64))
        sketch.append(least.astype(np.uint8).tobytes())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
        ["doc_id", "n_shingles", "node", "bands", "sketch"],
    )


def set_hash(shingles: np.ndarray) -> int | None:
    """A number that equal sets share; None for the empty set."""
    return int(words.mix(shingles + words.BASE).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def chained(sketches: np.ndarray) -> np.ndarray:
    """For each sketch, the first one that it is joined with by a chain of pairs with enough equal minima."""
    root, left = np.arange(len(sketches)), np.arange(len(sketches))
    least, columns = LEAST_EQUAL_MINIMA * sketches.shape[1], np.ascontiguousarray(sketches.T)
    while len(left):
        start, reached = left[0], [left[0]]
        left, columns = left[1:], columns[:, 1:]
        # Each sketch meets all that no chain has reached before it.
        while reached and len(left):
            alike = (columns == sketches[reached.pop()][:, None]).sum(axis=0, dtype=np.int16) >= least
            if alike.any():
                root[left[alike]] = start
                reached += left[alike].tolist()
                left, columns = left[~alike], columns[:, ~alike]
    return root


def _join_in_bands(table: pa.Table) -> pa.Table:
    """Pairs that keep together what is alike in each band's group."""
    keys = np.stack([table[c].to_numpy() for c in ("block", "low", "high")])
    order = np.lexsort(keys[::-1])
    keys, nodes = keys[:, order], table["node"].to_numpy()[order]
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(order), -1)[order]
    cuts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
    root, size = np.arange(len(order)), np.diff(cuts)
    # Most groups are pairs, which are compared all at once.
    pairs = cuts[:-1][size == 2]
    pairs = pairs[(sketches[pairs] == sketches[pairs + 1]).mean(axis=1) >= LEAST_EQUAL_MINIMA]
    root[pairs + 1] = pairs
    for a, n in zip(cuts[:-1][size > 2], size[size > 2]):
        root[a : a + n] = a + chained(sketches[a : a + n])
    linked = root != np.arange(len(order))
    return pa.table({"a": nodes[root[linked]], "b": nodes[linked]})


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs of classes that connect all those that agree in a band and in enough minima.

    All classes of a band's group meet each other, since two that are alike may
    both differ from the rest of their group.
    """
    keys = classes.select("node", F.explode("bands").alias("block"))
    shared = keys.groupBy("block").count().where("count > 1").select("block")
    members = save(keys.join(shared, "block"), "shingles")
    dealt = deal(members).join(classes.select("node", "sketch"), "node")
    return dealt.groupBy("lot", "large").applyInArrow(_join_in_bands, "a long, b long").distinct()


class SignatureTree:
    """Sets under nodes that hold token bitmaps and size ranges; its leaves hold exact tables."""

    def __init__(self, sets: list[np.ndarray], rows: np.ndarray, bits: int):
        size = np.array([len(sets[r]) for r in rows])
        order = np.lexsort((np.array([sets[r][0] for r in rows]), size))
        self.rows, self.size = rows[order], size[order]
        bitmap = np.zeros((len(rows), bits // 8), dtype=np.uint8)
        for i, r in enumerate(self.rows):
            flags = np.zeros(bits, dtype=bool)
            flags[sets[r] & np.uint64(bits - 1)] = True
            bitmap[i] = np.packbits(flags)
        bitmap = bitmap.view(np.uint64)
        # Tokens that share a bit with another one of their set: so many more than bits may be in common.
        extra = self.size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        self.levels, level = [], (bitmap, self.size, self.size, extra)
        width = LEAF_SETS
        while True:
            cuts = np.arange(0, len(level[0]), width)
            level = tuple(f.reduceat(x, cuts, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)
            if len(cuts) == 1:
                break
            width = FAN_OUT
        self.sets, self.tables = sets, {}

    def leaf(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct tokens of a leaf, and which of its sets hold each."""
        if i not in self.tables:
            own = [self.sets[r] for r in self.rows[i * LEAF_SETS : (i + 1) * LEAF_SETS]]
            tokens, at = np.unique(np.concatenate(own), return_inverse=True)
            held = np.zeros((len(tokens), len(own)), dtype=np.uint8)
            held[at, np.repeat(np.arange(len(own)), [len(s) for s in own])] = 1
            self.tables[i] = tokens, held
        return self.tables[i]


def _may_link(x: tuple, y: tuple, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of nodes may hold two sets that are similar enough."""
    least = LEAST_PERCENT / (100 + LEAST_PERCENT) * (x[1][i] + y[1][j])
    sizes = (100 * x[2][i] >= LEAST_PERCENT * y[1][j]) & (100 * y[2][j] >= LEAST_PERCENT * x[1][i])
    overlap = np.bitwise_count(x[0][i] & y[0][j]).sum(axis=1, dtype=np.int64) + np.minimum(x[3][i], y[3][j])
    return sizes & (np.minimum(overlap, np.minimum(x[2][i], y[2][j])) >= least - 1e-9)


def joined_leaves(one: SignatureTree, other: SignatureTree):
    """Traverse two trees at once; yields the pairs of leaves that may hold links."""
    top = max(len(one.levels), len(other.levels)) - 1
    stack = [(top, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while stack:
        depth, i, j = stack.pop()
        x, y = one.levels[min(depth, len(one.levels) - 1)], other.levels[min(depth, len(other.levels) - 1)]
        keep = _may_link(x, y, i, j)
        if one is other:
            keep &= i <= j
        i, j = i[keep], j[keep]
        if depth == 0:
            yield from zip(i.tolist(), j.tolist())
            continue
        below = []
        for tree, node in ((one, i), (other, j)):
            children = node[:, None] * FAN_OUT + np.arange(FAN_OUT) if depth < len(tree.levels) else node[:, None]
            below.append((children, children < len(tree.levels[min(depth - 1, len(tree.levels) - 1)][0])))
        a = np.repeat(below[0][0], below[1][0].shape[1], axis=1).ravel()
        b = np.tile(below[1][0], (1, below[0][0].shape[1])).ravel()
        real = (np.repeat(below[0][1], below[1][1].shape[1], axis=1) & np.tile(below[1][1], (1, below[0][1].shape[1]))).ravel()
        a, b = a[real], b[real]
        # Parts of bounded size keep the traversal's memory small.
        stack += [(depth - 1, a[k : k + 4096], b[k : k + 4096]) for k in range(0, len(a), 4096)]


def link_sets(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact number of links of each set, and enough of the links (a, b) to connect all that are connected."""
    links, first, second = np.zeros(len(sets), dtype=np.int64), [], []
    largest = max(len(sets[r]) for r in (one if other is None else np.concatenate([one, other])))
    bits = 1 << max(9, int(2 * largest).bit_length())
    left = SignatureTree(sets, one, bits)
    right = left if other is None else SignatureTree(sets, other, bits)
    for i, j in joined_leaves(left, right):
        (tokens_a, held_a), (tokens_b, held_b) = left.leaf(i), right.leaf(j)
        _, a, b = np.intersect1d(tokens_a, tokens_b, assume_unique=True, return_indices=True)
        common = held_a[a].T.astype(np.float32) @ held_b[b].astype(np.float32)
        rows_a, rows_b = left.rows[i * LEAF_SETS : (i + 1) * LEAF_SETS], right.rows[j * LEAF_SETS : (j + 1) * LEAF_SETS]
        union = left.size[i * LEAF_SETS : (i + 1) * LEAF_SETS, None] + right.size[j * LEAF_SETS : (j + 1) * LEAF_SETS] - common
        linked = 100 * common.astype(np.float64) >= LEAST_PERCENT * union
        if left is right and i == j:
            linked = np.triu(linked, 1)
        a, b = np.nonzero(linked)
        np.add.at(links, rows_a[a], 1)
        np.add.at(links, rows_b[b], 1)
        both = np.concatenate([rows_a, rows_b])
        root = both[least_linked(len(both), a, b + len(rows_a))]
        first.append(both[root != both])
        second.append(root[root != both])
    return links, np.concatenate(first) if first else np.zeros(0, np.int64), np.concatenate(second) if second else np.zeros(0, np.int64)


def _compare(table: pa.Table, one: np.ndarray, other: np.ndarray | None) -> pa.Table:
    """Links of each class of a comparison, and a class it is connected with."""
    rows = one if other is None else np.concatenate([one, other])
    part = table.take(pa.array(rows))
    hashes, bounds = words.hash_words(filled_text(part["text"]))
    nodes, sets = part["node"].to_numpy(), [words.shingle_set(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    # An id that occurs with several texts brings them all; only the class's own counts, once.
    right, seen = np.zeros(len(rows), dtype=bool), set()
    for i, (node, shingles) in enumerate(zip(nodes.tolist(), sets)):
        if node not in seen and set_hash(shingles) == node:
            right[i] = True
            seen.add(node)
    sides = [np.flatnonzero(right[: len(one)]), np.flatnonzero(right[len(one) :]) + len(one)]
    if not len(sides[0]) or (other is not None and not len(sides[1])):
        return pa.table({"node": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    links, a, b = link_sets(sets, sides[0], None if other is None else sides[1])
    own = np.concatenate(sides)
    root = least_linked(len(rows), a, b)
    return pa.table({"node": nodes[own], "root": nodes[root[own]], "links": links[own]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``class_id``, ``class_links``.

    ``component_id`` is the least id reachable by links, ``class_id`` the least id
    among documents with the same set, and ``class_links`` the number of other
    classes linked directly.
    """
    docs = docs.select(column(docs, "doc_id", "long"), column(docs, "text", "string"))
    described = save(map_batches(docs, describe, "doc_id long, n_shingles long, node long, bands array<long>, sketch binary"), "shingles")
    classes = save(
        described.where("node is not null and doc_id is not null").groupBy("node").agg(
            F.min("doc_id").alias("class_id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")
        ),
        "shingles",
    )
    blocks = components(candidates(classes)).withColumnRenamed("component", "block")
    dealt = deal(blocks).join(classes.select("node", F.col("class_id").alias("doc_id")), "node")
    compared = save(compare_in_blocks(dealt.join(docs, "doc_id"), _compare, "node long, root long, links long"), "shingles")
    group = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("class_links"))
    known = classes.select("node", "class_id").join(group, "node", "left").join(links, "node", "left")
    least = known.groupBy("component").agg(F.min("class_id").alias("least_id"))
    known = known.join(least, "component", "left").select(
        "node", "class_id", F.coalesce("least_id", "class_id").alias("component_id"), F.coalesce("class_links", F.lit(0)).alias("class_links")
    )
    return described.select("doc_id", "n_shingles", "node").join(known, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_links", F.lit(0)).alias("class_links"),
    )


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the whole documents table with itself by shingle similarity."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
