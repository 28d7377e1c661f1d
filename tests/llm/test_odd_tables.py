"""Conversations, vectors and pages with nulls, ties, repeated rows, clashing names and no rows at all.

All conversations and pages here are made up for the tests.
"""

import hashlib

import pytest

from isobar.llm import archives, chat, vectors


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_of_odd_rows_read_back(spark):
    rows = [
        (1, 2, "assistant", "b", "x"), (1, 1, "user", None, "x"), (1, 2, "assistant", "a", "x"), (1, None, None, "first", "x"),
        (1, 2, "assistant", "a", "x"), (None, 1, "assistant", "<|im_end|>", "x"), (2, 1, "user", "é" * 300_000, "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(table)).collect()}
    # Rows without a turn come first, ties by role and text, and repeated rows stay.
    said = [("", "first"), ("user", ""), ("assistant", "a"), ("assistant", "a"), ("assistant", "b")]
    assert (got[1].n_turns, got[1].turns_sha256) == (5, digest("".join(f"{r}\n{t}\n" for r, t in said)))
    assert (got[1].loss_chars, got[1].loss_sha256) == (3, digest("aab"))
    assert (got[None].n_turns, got[None].loss_sha256) == (1, digest("<|im_end|>"))
    assert (got[2].loss_chars, got[2].loss_sha256) == (0, digest("")) and got[2].formatted_chars > 300_000
    assert chat.digests(chat.format_conversations(table.limit(0))).count() == 0


def test_repeated_vectors_are_copies_and_empty_tables_stay_empty(spark):
    rows = [(5, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a"), (3, [2.0, 0.0], "a"), (7, [0.0, 1.0], "a"), (None, [0.0, 1.0], "a"), (8, [], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()), key=str)
    assert got == sorted([(5, 2, 3), (5, 2, 3), (3, 2, 3), (7, 1, 7), (None, 1, 7), (8, 0, 8)], key=str)
    assert vectors.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, "same"), (1, None, "same"), (None, "u", "same"), (2, "u\r\nWARC-Type: x", "other")]])
def test_archives_hold_every_row(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = archives.read_packages(archives.write_packages(table, f"file://{tmp_path}/a")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in got) == sorted((p or 0, len(h)) for p, _, h in rows)
    # A page whose row is repeated is written in full each time, since it can't refer to itself.
    assert sorted(r.refers_to or 0 for r in got if r.record_type == "revisit") == ([1] if rows else [])
