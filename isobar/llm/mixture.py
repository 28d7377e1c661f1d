"""Mixes sources of documents to target weights, counted in words.

Each source has a budget of words. Whole copies of the source are taken as often as
they fit; the rest of the budget is a subset-sum problem over the source's documents,
solved on their number by exact length: a proportional share of every length first,
then a bounded-knapsack table for what is left. Which documents of a length are taken
is decided by a seeded hash of their id, so reruns agree.

The plan works on counts by source and length. A source's knapsack runs in one task
on one row per distinct length; only one row per source reaches the driver, which
holds a weight for each of them anyway. Null texts have no words. Documents with the
same id have the same hash and are taken together. An empty table gives no rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.tables import column
from isobar.session import save

MOST_COPIES = 3
#: Words for which the knapsack table is filled; larger rests are reduced first.
TABLE_WORDS = 1 << 16
#: Seeded hashes have 62 bits; the 12 above this one deal the documents of a length into parts.
PART_SHIFT = 50


def cyclic_weights(sources: Iterable[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over sources by code point with null last."""
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: 1.0 + i % 3 for i, source in enumerate(order)}


def targets(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Share the sum of all sizes by weight, none above ``most`` times its source's size.

    What a full source can't take is shared again by weight among the others.
    """
    budget, full = float(sum(sizes.values())), {}
    while True:
        open_ = {s: weights[s] for s in sizes if s not in full}
        left, total = budget - sum(full.values()), sum(open_.values())
        shares = {s: left * w / total for s, w in open_.items()}
        over = {s: most * sizes[s] for s, share in shares.items() if share > most * sizes[s]}
        if not over:
            return full | shares
        full |= over


def fill(counts: dict[int, int], budget: int, seed: int = 0) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum to about the budget."""
    total = sum(length * n for length, n in counts.items())
    if budget <= 0 or not total:
        return {}
    taken = {length: min(n, n * budget // total) for length, n in counts.items()}
    rest = budget - sum(length * n for length, n in taken.items())
    lengths = sorted(x for x in counts if x)
    random.Random(seed).shuffle(lengths)
    for length in lengths:
        if rest <= TABLE_WORDS:
            break
        if taken[length] < counts[length] and length <= rest:
            taken[length] += 1
            rest -= length
    # Bit b of the table is set where some choice of documents has b words.
    mask, table, steps = (1 << (2 * rest + 1)) - 1, 1, []
    for length in lengths:
        spare, lot = min(counts[length] - taken[length], 2 * rest // length), 1
        while spare > 0 and not table >> rest & 1:
            lot = min(lot, spare)
            steps.append((length, lot, table))
            table |= table << (length * lot) & mask
            spare, lot = spare - lot, 2 * lot
    below = (table & ((1 << (rest + 1)) - 1)).bit_length() - 1
    above = table >> rest
    above = rest + (above & -above).bit_length() - 1 if above else None
    at = above if above is not None and above - rest < rest - below else below
    for length, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += lot
            at -= length * lot
    return {length: n for length, n in taken.items() if n}


def count_words(docs: DataFrame) -> DataFrame:
    """Documents with their ``size`` in words and the seeded hash that ranks them."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))


def _ranked(sized: DataFrame, seed: int) -> DataFrame:
    """Add the seeded hash that ranks documents, and a key that holds null sources too."""
    return sized.withColumn("rank_hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 2)).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    )


def plan(sized: DataFrame, weigh: Callable[[Iterable], dict], seed: int = 0) -> DataFrame:
    """What to take by (``source_key``, ``size``): ``copies`` of all, one more up to ``last_hash``."""
    ranked = _ranked(sized.select("doc_id", "source", "size"), seed)
    lengths = save(ranked.groupBy("source", "source_key", "size").agg(F.count("*").alias("n")), "mixture")
    sums = {r["source"]: int(r["words"]) for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    wanted = targets(sums, weigh(sums)) if sum(sums.values()) else {s: 0.0 for s in sums}
    rows = [("" if s is None else f"={s}", sums[s], float(wanted[s])) for s in sums]
    by_source = sized.sparkSession.createDataFrame(rows, "source_key string, source_size long, target double")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        copies = int(target // size) if size else 0
        extra = fill(dict(zip(map(int, group["size"]), map(int, group["n"]))), round(target - copies * size), seed)
        return group.assign(copies=copies, extra=[extra.get(int(s), 0) for s in group["size"]])[
            ["source_key", "size", "source_size", "target", "copies", "extra"]
        ]

    chosen = save(
        lengths.join(by_source, "source_key").groupBy("source_key")
        .applyInPandas(choose, "source_key string, size long, source_size long, target double, copies long, extra long"),
        "mixture",
    )
    # The hash of the last document taken: find its part of the hash range by counting, then its place there.
    parts = ranked.withColumn("part", F.shiftright("rank_hash", PART_SHIFT))
    upto = F.sum("count").over(Window.partitionBy("source_key", "size").orderBy("part"))
    last = (
        parts.groupBy("source_key", "size", "part").count().withColumn("upto", upto)
        .join(chosen.where("extra > 0").select("source_key", "size", "extra"), ["source_key", "size"])
        .where("upto >= extra and upto - count < extra")
        .select("source_key", "size", "part", (F.col("extra") - F.col("upto") + F.col("count")).cast("int").alias("nth"))
    )
    cut = parts.join(last, ["source_key", "size", "part"]).groupBy("source_key", "size", "nth").agg(
        F.sort_array(F.collect_list("rank_hash")).alias("hashes")
    ).select("source_key", "size", F.element_at("hashes", F.col("nth")).alias("last_hash"))
    return save(chosen.join(cut, ["source_key", "size"], "left").drop("extra").fillna(-1, ["last_hash"]), "mixture")


def apply(sized: DataFrame, chosen: DataFrame, seed: int = 0) -> DataFrame:
    """Sized documents with the number of ``times`` that the mix takes each."""
    return _ranked(sized, seed).join(chosen, ["source_key", "size"]).withColumn(
        "times", F.col("copies") + (F.col("rank_hash") <= F.col("last_hash")).cast("long")
    )


def mix(docs: DataFrame, weigh: Callable[[Iterable], dict] = cyclic_weights, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with its own columns."""
    sized = count_words(docs)
    counts = save(sized.select(column(docs, "doc_id", "long"), column(docs, "source", "string"), "size"), "sizes")
    taken = apply(sized, plan(counts, weigh, seed), seed).where("times > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of each document of the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = save(count_words(docs).select("doc_id", "source", "size"), "sizes")
    return apply(sized, plan(sized, cyclic_weights)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
