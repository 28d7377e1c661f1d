"""Repairs the structure of damaged conversations with the cheapest edits.

A conversation in order is an optional system turn, then user and assistant turns in
pairs. Its rows are kept, given another role or deleted, and turns without text are
inserted, until it has that form. Blank rows and repeats of an earlier row must go, and
a text that breaks off costs extra while it stays. Of equally cheap repairs, the one
whose edits' initials (D, I, K, R) come first in ASCII order is taken.

The edits are found by depth-first branch and bound on one letter per row, so texts stay
out of the search and a long conversation needs little memory. It is searched in
segments of ``SEGMENT_ROWS`` rows, from and to every state that the grammar can be in,
and the segments' results are then linked; this gives the same edits as one search.

Null roles and texts count as one space. Rows with a null turn come first, and rows of
one turn are ordered by role and text; repeated rows all count. Rows with a null
``conv_id`` form a conversation of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.tables import column, map_batches
from isobar.session import save

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
SEGMENT_ROWS = 256
SPACES = " \t\n\v\f\r"

#: States of the grammar: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must follow each state (a system turn may also come first).
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
COMPLETE = (START, ASSISTANT)
FAR = 1 << 40


def moves(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with one row: (initial, cost, next state), in ASCII order.

    ``code`` is the initial of the row's role, in upper case where the text breaks
    off, or ``x`` where the row must go.
    """
    yield "D", DELETE, state
    if code != "x":
        extra, role = CUT_OFF * code.isupper(), ROLE_OF.get(code.lower())
        if role == FOLLOWS[state] or (role == SYSTEM and state == START):
            yield "K", KEEP + extra, role
        yield "R", REROLE + extra, FOLLOWS[state]


def suffix_bounds(codes: str, end: int, last: bool) -> list[list[int]]:
    """Least cost from each row and state to the state ``end`` behind the last row."""
    bounds: list[list[int]] = []
    for code in (None, *reversed(codes)):
        if code is None:
            here = [0 if state == end else FAR for state in range(4)]
        else:
            here = [min(cost + bounds[-1][to] for _, cost, to in moves(code, state)) for state in range(4)]
        for _ in range(3 if code is not None or last else 0):
            here = [min(here[state], INSERT + here[FOLLOWS[state]]) for state in range(4)]
        bounds.append(here)
    return bounds[::-1]


@lru_cache(maxsize=4096)
def search(codes: str, begin: int, end: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits that lead from one state to another, as (cost, initials).

    Turns are inserted behind the last row only if it ends the conversation.
    """
    bounds = suffix_bounds(codes, end, last)
    if bounds[0][begin] >= FAR:
        return None
    best_cost, best_audit = bounds[0][begin], None
    known: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, begin, 0, "")]
    while stack:
        row, state, cost, audit = stack.pop()
        if cost + bounds[row][state] > best_cost or (best_audit is not None and audit > best_audit[: len(audit)]):
            continue
        # Equally cheap ways to a node are never beginnings of each other, so the lesser stays ahead to the end.
        if known.get((row, state), (FAR, "")) <= (cost, audit):
            continue
        known[row, state] = cost, audit
        if row == len(codes) and state == end:
            best_cost, best_audit = cost, audit
        following = [(row, FOLLOWS[state], cost + INSERT, audit + "I")] if row < len(codes) or last else []
        if row < len(codes):
            following += [(row + 1, to, cost + more, audit + initial) for initial, more, to in moves(codes[row], state)]
        # The least edit is pushed last, so it is tried first.
        stack += sorted(following, key=lambda node: node[3], reverse=True)
    return best_cost, best_audit


def cheapest(segments: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """The cheapest edits of a whole conversation: cost, and the state and initials at each segment."""
    # For each state: the cost of reaching it, and the rank of the initials so far among those of all states.
    reached, history = {START: (0, 0)}, []
    for i, codes in enumerate(segments):
        last = i + 1 == len(segments)
        ways: dict[int, tuple[int, tuple[int, str], int]] = {}
        for begin, (cost, rank) in reached.items():
            for end in COMPLETE if last else range(4):
                found = search(codes, begin, end, last)
                if found is not None:
                    way = (cost + found[0], (rank, found[1]), begin)
                    ways[end] = min(ways.get(end, way), way)
        ranks = {initials: n for n, initials in enumerate(sorted({way[1] for way in ways.values()}))}
        history.append(ways)
        reached = {end: (way[0], ranks[way[1]]) for end, way in ways.items()}
    end = min(reached, key=reached.get)
    cost, path = reached[end][0], []
    for ways in reversed(history):
        _, (_, audit), begin = ways[end]
        path.append((begin, audit))
        end = begin
    return cost, path[::-1]


def turns_of_rows(codes: str, state: int, audit: str) -> list[str]:
    """What each row of a segment becomes, one letter per turn of the result.

    ``k`` is the row itself, ``u`` and ``a`` the row with another role, ``U`` and ``A``
    an inserted turn; a deleted row leaves no letter.
    """
    rows, turns = [], ""
    for edit in audit:
        if edit == "K":
            turns, state = turns + "k", ROLE_OF[codes[len(rows)].lower()]
        elif edit != "D":
            state = FOLLOWS[state]
            turns += {USER: "u", ASSISTANT: "a"}[state] if edit == "R" else {USER: "U", ASSISTANT: "A"}[state]
        if edit != "I":
            rows.append(turns)
            turns = ""
    rows[-1] += turns
    return rows


def diagnose(conversations: DataFrame) -> DataFrame:
    """Rows in order with their ``place``, first ``fault`` and whether their role may not follow the one before."""
    said = [F.coalesce(column(conversations, c, "string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = conversations.select(column(conversations, "conv_id", "long"), column(conversations, "turn", "long"), *said)
    # Both windows and the order need the rows of a conversation together, so they share this exchange.
    rows = rows.repartition("conv_id")
    by_turn = [F.asc_nulls_first("turn"), "role", "text"]
    rows = rows.withColumn("repeat", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn[0])) > 1)
    order = Window.partitionBy("conv_id").orderBy(*by_turn)
    words = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(words == "", F.lit("blank")).when(F.col("repeat"), F.lit("duplicate"))
        .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), F.lit("truncated"))
    )
    initial = F.left("role", F.lit(1))
    before, last_turn = F.lag(initial).over(order), F.lag("turn").over(order)
    return rows.select(
        "conv_id", "turn", "role", "text", (F.row_number().over(order) - 1).alias("place"), fault.alias("fault"),
        F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & (last_turn.isNull() | (F.col("turn") != last_turn))).alias("new_turn"),
    )


def _code() -> Column:
    initial = F.left("role", F.lit(1))
    kept = F.when(initial.isin(*ROLE_OF), initial).otherwise(F.lit("o"))
    return F.when(F.col("fault").isin("blank", "duplicate"), F.lit("x")).when(F.col("fault") == "truncated", F.upper(kept)).otherwise(kept)


def plan(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of diagnosed rows: ``cost``, ``audit`` and what its rows become."""
    coded = rows.select("conv_id", (F.col("place") / SEGMENT_ROWS).cast("long").alias("segment"), "place", _code().alias("code"))
    # Segments first: their lists are short, and a conversation is then one letter per row.
    pieces = coded.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("codes"))
    pieces = pieces.select("conv_id", F.struct("segment", F.array_join(F.col("codes.code"), "").alias("codes")).alias("piece"))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select("conv_id", F.col("pieces.codes").alias("codes"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [cheapest(codes) for codes in batch.column("codes").to_pylist()]
        become = [
            [turns_of_rows(codes, *way) for codes, way in zip(segments, path)] for segments, (_, path) in zip(batch.column("codes").to_pylist(), found)
        ]
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([cost for cost, _ in found], pa.int64()),
             pa.array(["".join(audit for _, audit in path) for _, path in found], pa.string()),
             pa.array(become, pa.list_(pa.list_(pa.string())))],
            ["conv_id", "cost", "audit", "become"],
        )

    return map_batches(whole, run, "conv_id long, cost long, audit string, become array<array<string>>")


def apply(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place``, ``step`` (their order), ``role`` and ``text``."""
    become = edits.select(F.col("conv_id").alias("of"), F.posexplode("become").alias("segment", "become"))
    own = (F.col("place") / SEGMENT_ROWS).cast("int") == F.col("segment")
    met = rows.join(become, F.col("conv_id").eqNullSafe(F.col("of")) & own)
    met = met.withColumn("letters", F.get("become", F.col("place") % SEGMENT_ROWS)).where("letters != ''")
    turns = met.select("conv_id", "place", "role", "text", F.posexplode(F.split("letters", "")).alias("step", "letter"))
    role = F.when(F.lower("letter") == "u", F.lit("user")).when(F.lower("letter") == "a", F.lit("assistant")).otherwise(F.col("role"))
    text = F.when(F.col("letter").isin("U", "A"), F.lit("")).otherwise(F.col("text"))
    return turns.select("conv_id", "place", "step", role.alias("role"), text.alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    Turns pass in order, so that no conversation is ever held whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield out(done)
        if digest is not None:
            yield out([(current, digest.hexdigest())])

    def out(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])

    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations: their repaired turns, and one row of findings for each.

    Findings are ``gaps`` (turn numbers missing between the first and the last), rows by
    first fault, ``illegal`` successions of roles, the repair's ``cost`` and its ``audit``.
    """
    rows = save(diagnose(conversations), "conversations")
    edits = save(plan(rows), "edits")
    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"),
    )
    audits = edits.select(F.col("conv_id").alias("of"), "cost", "audit")
    return apply(rows, edits), counted.join(audits, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
