"""Chat conversations as one training text each, checked by reading it back.

A turn is written as ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and
a line end. A deterministic parser reads every formatted conversation back. Where
the recovered turns differ from the source because a text or role holds control
strings of its own, those turns are escaped and the conversation is formatted and
read again, until both are identical. Escaping adds one backslash inside each
``<|`` (``<\\|``), and inside each ``<\\|`` that was there before, so it can always
be undone; most conversations need none.

Null texts and roles count as empty, and rows with a null turn come first. Turns of
equal number are ordered by role and text; repeated rows all stay.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.tables import column, map_batches

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: line ends and the marks that stand for them are escaped too."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """The turns of a formatted conversation: role, text, and where the text stands.

    None where the whole string isn't a sequence of turns. Any end mark ends a
    turn, and no text or role holds a mark, as for a tokenizer that knows them.
    """
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or not formatted.startswith("\n", found.end()) or START in found[2] or START in found[1] or END in found[1]:
            return None
        turns.append((unescape_role(found[1]), unescape(found[2]), found.start(2), found.end(2)))
        at = found.end() + 1
    return turns


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Format turns so that :func:`parse` recovers them; also the spans to train on."""
    written = list(turns)
    for attempt in range(3):
        formatted = "".join(f"{START}{role}\n{text}{END}\n" for role, text in written)
        back = parse(formatted)
        if back is not None and [t[:2] for t in back] == turns:
            return formatted, [(a, b) for role, _, a, b in back if role == TRAINED_ROLE]
        # Which turns conflict is found by reading each one on its own.
        for i, (role, text) in enumerate(turns):
            alone = parse(f"{START}{role}\n{text}{END}\n")
            if attempt or alone is None or [t[:2] for t in alone] != [(role, text)]:
                written[i] = escape_role(role), escape(text)
    raise AssertionError("an escaped conversation did not read back as its source")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the text and ``trained`` the code-point spans of the assistant's
    texts in it, for the loss mask. A conversation is one training example, so its
    turns meet in one row.
    """
    rows = turns.select(
        column(turns, "conv_id", "long"),
        F.struct(
            column(turns, "turn", "long"),
            F.coalesce(column(turns, "role", "string"), F.lit("")).alias("role"),
            F.coalesce(column(turns, "text", "string"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [render([(t["role"], t["text"]) for t in said]) for said in batch.column("said").to_pylist()]
        spans = [[{"start": a, "end": b} for a, b in trained] for _, trained in done]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(spans, pa.list_(span))],
            ["conv_id", "formatted", "trained"],
        )

    return map_batches(grouped, run, "conv_id long, formatted string, trained array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: turns, and the unescaped text under the loss mask."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, trained in zip(batch.column("formatted").to_pylist(), batch.column("trained").to_pylist()):
            turns = [{"role": t[0], "text": t[1]} for t in parse(text)]
            rows.append({"turns": turns, "loss_text": "".join(unescape(text[s["start"] : s["end"]]) for s in trained), "formatted_chars": len(text)})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        schema = pa.schema([("turns", pa.list_(turn)), ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
        read = pa.RecordBatch.from_pylist(rows, schema=schema)
        return pa.RecordBatch.from_arrays([batch.column("conv_id"), *read.columns], ["conv_id", *schema.names])

    return map_batches(
        formatted.select("conv_id", "formatted", "trained"), run,
        "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long",
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, for comparison with their source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
