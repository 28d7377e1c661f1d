"""SimHash document fingerprints and search by Hamming radius.

Each distinct run of two words votes on the 128 bits of its hash, weighted by the
logarithm of its count; a bit is set where the votes for it win. Texts that share
most of their wording agree in most bits, unrelated texts in about half of them.

:func:`within_radius` finds all fingerprints within a few bits of the queried ones.
Fingerprints are cut into blocks; any two that differ in ``radius`` bits agree in
all but ``radius`` blocks, so one table for each choice of the other blocks, joined
on those blocks, holds every match.

Null texts count as empty; empty texts have a fingerprint of zeros. Rows are never
merged, so repeated rows and equal ids each keep their own fingerprint.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm import words
from isobar.llm.tables import filled_text, map_batches

BITS = 128
TERM_WORDS = 2
_SECOND_HALF = np.uint64(0xD6E8FEB86659FD93)
#: Terms whose votes are counted at a time, which bounds memory for long texts.
TERMS_AT_ONCE = 1 << 16


def simhash(terms: np.ndarray) -> str:
    """The fingerprint of a text's term hashes, as 32 hexadecimal digits."""
    if not len(terms):
        return "0" * (BITS // 4)
    terms = np.sort(terms)
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    weights = np.log1p(np.diff(np.append(first, len(terms)))).astype(np.float32)
    terms = terms[first]
    votes = np.zeros(BITS, dtype=np.float64)
    for i in range(0, len(terms), TERMS_AT_ONCE):
        part = terms[i : i + TERMS_AT_ONCE]
        bits = np.unpackbits(np.stack([part, words.mix(part ^ _SECOND_HALF)], axis=1).view(np.uint8), axis=1)
        votes += weights[i : i + TERMS_AT_ONCE] @ bits.astype(np.float32)
    return np.packbits(votes > weights.sum(dtype=np.float64) / 2).tobytes().hex()


def simhashes(texts: pa.Array) -> pa.Array:
    """Fingerprints of a batch of texts."""
    hashes, bounds = words.hash_words(texts)
    return pa.array(
        [simhash(words.ngrams(hashes[a:b], TERM_WORDS)) for a, b in zip(bounds, bounds[1:])], pa.string()
    )


def fingerprint(docs: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """Fingerprint whole texts.

    ``texts`` maps each text column to the name of its fingerprint column; the
    columns in ``keep`` are carried along and all others dropped.
    """
    rows = docs.select(*[F.col(f"`{c}`") for c in [*keep, *texts]])
    kept = rows.select(*[F.col(f"`{c}`") for c in keep]).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{c}` string" for c in texts.values())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(i) for i in range(len(keep))]
        columns += [simhashes(filled_text(batch.column(len(keep) + i))) for i in range(len(texts))]
        return pa.RecordBatch.from_arrays(columns, [*keep, *texts.values()])

    return map_batches(rows, run, schema)


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    half = lambda c, start: F.conv(F.substring(c, start, 16), 16, -10).cast("long")
    return F.bit_count(half(a, 1).bitwiseXOR(half(b, 1))) + F.bit_count(half(a, 17).bitwiseXOR(half(b, 17)))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1."""
    return F.lit(1.0) - distance(a, b) / F.lit(float(BITS))


def _blocks(name: str, blocks: int) -> list[Column]:
    digits = BITS // 4 // blocks
    return [F.substring(name, i * digits + 1, digits) for i in range(blocks)]


def _block_tables(fingerprints: DataFrame, name: str, tables: list[tuple[int, ...]], blocks: int) -> DataFrame:
    """Each fingerprint once for each table, under the blocks that lead there."""
    cut = _blocks(name, blocks)
    keys = F.array(*[F.concat(*[cut[i] for i in chosen]) for chosen in tables])
    return fingerprints.select("*", F.posexplode(keys).alias("block_table", "block_key"))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a queried and an indexed fingerprint that differ in at most ``radius`` bits.

    Both inputs have a ``fingerprint`` column; the result has the distinct pairs
    (``fingerprint``, ``match``, ``bits``) and ``copies``, the rows of the index with the
    match. A fingerprint's match with itself is included where it is indexed. ``blocks``
    must divide 32 and exceed ``radius``; more blocks make longer keys, hence fewer
    candidates, in more tables.
    """
    if not radius < blocks or 32 % blocks:
        raise ValueError("blocks must divide 32 and exceed the radius")
    tables = list(combinations(range(blocks), blocks - radius))
    asked = queries.select("fingerprint").where("fingerprint is not null").distinct()
    known = index.where("fingerprint is not null").groupBy(F.col("fingerprint").alias("match")).agg(F.count("*").alias("copies"))
    pairs = _block_tables(asked, "fingerprint", tables, blocks).join(
        _block_tables(known, "match", tables, blocks), ["block_table", "block_key"]
    )
    # A pair that meets in several tables counts in the first one.
    agree = [a == b for a, b in zip(_blocks("fingerprint", blocks), _blocks("match", blocks))]
    first = F.coalesce(*[F.when(reduce(and_, [agree[i] for i in chosen]), F.lit(t)) for t, chosen in enumerate(tables)])
    bits = distance(F.col("fingerprint"), F.col("match"))
    return pairs.where((bits <= radius) & (first == F.col("block_table"))).select("fingerprint", "match", bits.alias("bits"), "copies")


def count_within_radius(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """How many rows of the index each queried ``fingerprint`` matches, as ``matches``; those without any are left out."""
    return within_radius(queries, index, radius, blocks).groupBy("fingerprint").agg(F.sum("copies").alias("matches"))
