"""Packs tokenised documents into training sequences with few gaps.

Documents longer than a sequence are cut into full pieces, the remainder first; all
others stay whole. How to fill the sequences is planned from the number of pieces of
each length alone, which is a table of at most ``capacity`` rows however large the
corpus: pieces above a third of the capacity are matched greedily, two to a sequence
at most, the largest with the largest that still fits; smaller ones then go, largest
first, where they leave the smallest gap. Each piece finds its place from its rank
among the pieces of its length.

Null texts count as empty and still give their end token. Repeated rows are packed
as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.tables import column, filled_text, small_batches
from isobar.llm.tokens import WordTokenizer
from isobar.session import save

CAPACITY = 1024
END_TOKEN = 2


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, np.ndarray]:
    """Fill sequences with so many pieces of each length.

    Returns, for each length, rows of (first rank, pieces, first sequence, offset):
    the pieces from that rank on go to consecutive sequences, at that offset. The
    work and the result depend on the number of distinct lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    opened = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs[length].append((ranks[length], n, sequence, offset))
        ranks[length] += n
        left[length] -= n

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            mate = next((x for x in large if length + x <= capacity and left[x] > (x == length)), None)
            n = left[length] if mate is None else left[length] // 2 if mate == length else min(left[length], left[mate])
            put(length, n, opened, 0)
            if mate is not None:
                put(mate, n, opened, length)
            gaps[capacity - length - (mate or 0)].append((opened, n))
            opened += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, groups in gaps.items() if g >= length and groups), default=capacity)
            first, n = gaps[gap].pop() if gaps[gap] else (opened, -(-left[length] // (capacity // length)))
            opened = max(opened, first + n)
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            for k in range(each):
                put(length, filled, first, capacity - gap + k * length)
            gaps[gap - each * length].append((first, filled))
            if filled < n:
                gaps[gap].append((first + filled, n - filled))
    return {length: np.array(rows, dtype=np.int64) for length, rows in runs.items()}


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut them into pieces, ranked by length within each task."""
    rows = docs.select(column(docs, "doc_id", "long"), column(docs, "text", "string"))
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("task_rank", pa.int64())]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    if with_ids:
        fields, schema = [*fields, ("ids", pa.list_(pa.int32()))], schema + ", ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in (part for whole in batches for part in small_batches(whole)):
            out = [[] for _ in fields]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(filled_text(batch.column(1)))):
                ids = np.append(ids, np.uint32(END_TOKEN)).astype("<u4")
                total = len(ids)
                bounds = [0, *range(total % capacity or min(total, capacity), total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[a:b]
                    row = [doc_id, piece, a, b - a, zlib.crc32(part.tobytes()), task, seen[b - a]]
                    seen[b - a] += 1
                    for values, value in zip(out, [*row, part.astype(np.int32)] if with_ids else row):
                        values.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, (_, t) in zip(out, fields)], [n for n, _ in fields])

    return rows.mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and ``offset`` in tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON, by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR. ``with_ids`` adds
    the token ids of each piece.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = save(cut(docs, tokenizer, capacity, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank_before"))
    places = plan({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("rank_before") + F.col("task_rank"))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        sequence, offset = np.empty(len(rank), dtype=np.int64), np.empty(len(rank), dtype=np.int64)
        for length in np.unique(lengths):
            own, runs = lengths == length, places[int(length)]
            run = runs[np.searchsorted(runs[:, 0], rank[own], side="right") - 1]
            sequence[own], offset[own] = run[:, 2] + rank[own] - run[:, 0], run[:, 3]
        kept = [batch.column(c) for c in names]
        return pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return ranked.select(*names, "rank").mapInArrow(
        lambda batches: (place(b) for b in batches if b.num_rows), schema + ", sequence_id long, offset long"
    )


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
