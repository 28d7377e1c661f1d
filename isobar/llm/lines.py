"""Drops lines that recur across documents, found as templates of a parse tree.

As in log parsing, a line descends a tree of fixed depth: by its number of words, then
by its first words, where words with digits count as variable. In the leaf it joins
the template that agrees with it in most positions, and positions that differ become
variable. A template that several documents hold stays in the one with the least id
and is dropped from the others. Lines of templates with few constant words, such as
short sentences and rows of numbers, may say different things: they recur only as the
same words.

Lines of fewer than ``BLOCK_WORDS`` words, such as ``}`` or "Yes.", are ordinary text that
many documents share. They go only inside a recurring passage: with the lines before and
after them, or the document's edge, and at least one longer line.

A document made up of recurring lines alone, such as a copy, is left without words.
Null texts stay null; lines without words are never dropped. Documents without an id
count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import words
from isobar.llm.tables import filled_text, map_batches
from isobar.session import save

LEADING_WORDS = 3
#: Words from which a line that recurs is dropped wherever it stands.
BLOCK_WORDS = 8
#: Share of positions in which a line must agree with a template.
LEAST_ALIKE = 0.75
#: Constant words beyond the leading ones that a template needs for its lines to count as one.
LEAST_CONSTANT = 4
#: Distinct lines of a leaf that one task parses; larger leaves are parsed in parts and their templates merged.
LEAF_LINES = 20_000
VARIABLE = np.uint64(0x5851F42D4C957F2D)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def read_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """All lines with words: their place, leaf, hashes, constant words, and 16 bits of every word.

    ``whole`` is the hash with variable words left open, ``exact`` that of all words
    where it differs.
    """
    texts = filled_text(batch.column("text"))
    raw, bounds = words.text_bytes(texts)
    starts, ends = words.word_spans(raw, bounds, words.WHITE_SPACE)
    hashes = words.hash_spans(raw, starts, ends)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[raw], dtype=np.int64)))
    exact = hashes.copy()
    hashes[digits[ends] > digits[starts]] = VARIABLE
    # Lines are numbered through the batch: each text starts a new one.
    breaks = np.zeros(len(raw) + 1, dtype=np.int64)
    breaks[1:] = raw == 10
    np.add.at(breaks, bounds[:-1], 1)
    breaks = np.cumsum(breaks)
    line = breaks[starts]
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.zeros(0, np.int64)
    n = np.diff(np.append(first, len(line)))
    owner = np.searchsorted(bounds, starts[first], side="right") - 1
    leaf = n.astype(np.uint64)
    for k in range(LEADING_WORDS):
        leaf = leaf * words.BASE + np.where(n > k, hashes[np.minimum(first + k, max(0, len(hashes) - 1))], np.uint64(0))
    position = np.arange(len(line)) - np.repeat(first, n)
    powers = np.multiply.accumulate(np.full(int(n.max(initial=0)) + 1, words.BASE, dtype=np.uint64))
    total = lambda x: np.add.reduceat(x, first) if len(first) else np.zeros(0, x.dtype)
    whole, exact = total(hashes * powers[position]), total(exact * powers[position])
    constant = total(((hashes != VARIABLE) & (position >= LEADING_WORDS)).astype(np.int32))
    # No word's short code is that of a variable position, 0.
    codes = np.where(hashes == VARIABLE, 0, (hashes >> np.uint64(48)) | np.uint64(1)).astype("<u2")
    coded = pa.BinaryArray.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer((2 * np.append(first, len(line))).astype(np.int32)), pa.py_buffer(codes)]
    )
    taken = batch.select(["doc_id", "doc_key"]).take(pa.array(owner))
    # Places among the lines with words, and where a document's last one is.
    place = np.arange(len(first)) - np.searchsorted(owner, owner)
    last = np.append(owner[1:] != owner[:-1], True)[: len(first)]
    return pa.RecordBatch.from_arrays(
        [*taken.columns, pa.array((line[first] - breaks[bounds[:-1]][owner]).astype(np.int32)),
         pa.array(place.astype(np.int32)), pa.array(last), pa.array(n < BLOCK_WORDS),
         pa.array(words.mix(leaf).view(np.int64)), pa.array(words.mix(whole).view(np.int64)),
         pa.array(words.mix(exact).view(np.int64), mask=exact == whole), pa.array(constant, pa.int32()), coded],
        ["doc_id", "doc_key", "line", "place", "last", "short", "leaf", "whole", "exact", "constant", "codes"],
    )


def parse_leaf(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group a leaf's lines (lines × words) into templates; variable positions are 0.

    Returns each line's template number and the templates.
    """
    templates, n, number = np.empty_like(codes), 0, np.empty(len(codes), dtype=np.int64)
    for i, line in enumerate(codes):
        # Positions that are variable in both agree as well.
        alike = (templates[:n] == line).mean(axis=1) if n else np.zeros(0)
        best = int(alike.argmax()) if n else -1
        if n and alike[best] >= LEAST_ALIKE:
            templates[best][templates[best] != line] = 0
        else:
            best, n = n, n + 1
            templates[best] = line
        number[i] = best
    return number, templates[:n]


def _parse(table: pa.Table) -> pa.Table:
    """Template of each distinct line (leaf, part, whole) of a task's leaves."""
    table = table.sort_by([("leaf", "ascending"), ("part", "ascending"), ("whole", "ascending")])
    leaf, part, whole = (table[c].to_numpy() for c in ("leaf", "part", "whole"))
    codes = table["codes"].to_pylist()
    cuts = np.flatnonzero(np.concatenate(([True], (leaf[1:] != leaf[:-1]) | (part[1:] != part[:-1]), [True])))
    names, constant, made = np.empty(len(leaf), dtype=np.int64), np.empty(len(leaf), dtype=np.int32), []
    for a, b in zip(cuts, cuts[1:]):
        number, templates = parse_leaf(np.stack([np.frombuffer(c, "<u2") for c in codes[a:b]]))
        # A template is named by its first line.
        first = np.unique(number, return_index=True)[1]
        names[a:b] = whole[a:b][first[number]]
        constant[a:b] = (templates[:, LEADING_WORDS:] != 0).sum(axis=1)[number]
        made += [templates[k].tobytes() for k in number]
    return pa.table({"leaf": leaf, "whole": whole, "template": names, "constant": constant, "codes": pa.array(made, pa.binary())})


def _templates(lines: DataFrame) -> DataFrame:
    """``template`` of each (``leaf``, ``whole``) in leaves that hold several distinct lines, and its ``constant`` words."""
    sizes = lines.select("leaf", "whole").distinct().groupBy("leaf").count().where("count > 1")
    rows = lines.join(sizes, "leaf").groupBy("leaf", "whole").agg(F.any_value("codes").alias("codes"), F.any_value("count").alias("n"))
    rows = rows.withColumn("part", F.pmod(F.col("whole"), F.ceil(F.col("n") / LEAF_LINES)).cast("int"))
    lots = 4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "leaf long, whole long, template long, constant int, codes binary"
    lot = F.pmod(F.xxhash64("leaf", "part"), F.lit(lots)).alias("lot")
    parsed = save(rows.withColumn("lot", lot).groupBy("lot").applyInArrow(_parse, schema), "lines")
    # Leaves parsed in parts: their templates are parsed once more, as lines.
    split = rows.where(F.col("n") > LEAF_LINES).select("leaf").distinct()
    again = parsed.join(split, "leaf").groupBy("leaf", F.col("template").alias("whole")).agg(F.any_value("codes").alias("codes"))
    merged = again.withColumn("part", F.lit(0)).groupBy("leaf").applyInArrow(_parse, schema).select(
        "leaf", F.col("whole").alias("template"), F.col("template").alias("merged"), F.col("constant").alias("merged_constant")
    )
    return parsed.drop("codes").join(merged, ["leaf", "template"], "left").select(
        "leaf", "whole", F.coalesce("merged", "template").alias("template"), F.coalesce("merged_constant", "constant").alias("constant")
    )


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop, as one array of line numbers (from 0) for each ``doc_key`` that has any."""
    keyed = docs.select("doc_id", "doc_key", "text")
    schema = "doc_id long, doc_key long, line int, place int, last boolean, short boolean, leaf long, whole long, exact long, constant int, codes binary"
    lines = save(map_batches(keyed, read_lines, schema), "lines")
    known = lines.groupBy("leaf", "whole", "exact").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.any_value("constant").alias("own_constant")
    )
    exact = F.coalesce("exact", "whole")
    known = known.join(_templates(lines), ["leaf", "whole"], "left").withColumn("general", F.coalesce("constant", "own_constant") >= LEAST_CONSTANT)
    known = known.select(
        "leaf", "general", F.when(F.col("general"), F.coalesce("template", "whole")).otherwise(exact).alias("same"),
        exact.alias("exact"), "first_id", "last_id",
    )
    spread = known.groupBy("leaf", "general", "same").agg(F.min("first_id").alias("home"), F.max("last_id").alias("last")).where("home < last")
    recurring = known.join(spread, ["leaf", "general", "same"]).select("exact", "home")
    at = F.struct("place", "line", "last", "short").alias("at")
    marked = lines.select("doc_id", "doc_key", at, exact.alias("exact")).join(recurring, "exact").where("doc_id != home")
    found = marked.groupBy("doc_key").agg(F.sort_array(F.collect_set("at")).alias("found"))
    # Along a passage of lines that all recur, place and index grow together.
    passages = F.array_compact(F.transform("found", lambda m, i: F.when(~m.short, m.place - i)))
    found = found.withColumn("passages", F.array_distinct(passages)).where(F.size("passages") > 0)

    def enclosed(m: Column, i: Column) -> Column:
        before, after = F.get("found", i - 1).place == m.place - 1, F.get("found", i + 1).place == m.place + 1
        return F.array_contains("passages", m.place - i) & ((m.place == 0) | F.coalesce(before, F.lit(False))) & (m.last | F.coalesce(after, F.lit(False)))

    return found.select("doc_key", F.filter("found", lambda m, i: ~m.short | enclosed(m, i)).line.alias("dropped"))


def drop_recurring(docs: DataFrame) -> DataFrame:
    """Documents without their recurring lines, and ``dropped_lines``, how many those were.

    All columns stay as they are but for ``text``.
    """
    keyed = docs.withColumn("doc_key", F.xxhash64(F.col("doc_id"), F.col("text")))
    dropped = recurring_lines(keyed)
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return keyed.join(dropped, "doc_key", "left").select(*columns, F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the documents table without its recurring lines."""
    return drop_recurring(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "dropped_lines", "text")
