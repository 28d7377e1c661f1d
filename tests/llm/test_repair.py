"""Conversation repair against exhaustive search and cases worked out by hand.

All conversations here are made up for the tests.
"""

import hashlib
import random
import re

from isobar.llm import repair

TURNS = "conv_id long, turn long, role string, text string"


def exhaustive(codes):
    """Try all edits with up to two inserted turns at each place, and take the cheapest."""
    found = []

    def go(row, roles, cost, audit, inserted):
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if row == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(row, roles + role, cost + 3, audit + "I", inserted + 1)
        if row == len(codes):
            return
        code = codes[row]
        go(row + 1, roles, cost + 4, audit + "D", 0)
        if code != "x":
            extra = 3 * code.isupper()
            go(row + 1, roles + code.lower(), cost + extra, audit + "K", 0)
            for role in "ua":
                go(row + 1, roles + role, cost + 3 + extra, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_equal_exhaustive_search():
    rng = random.Random(5)
    for _ in range(120):
        codes = "".join(rng.choices("suaxSUAoO", weights=[2, 5, 5, 2, 1, 1, 1, 1, 1], k=rng.randint(1, 4)))
        cost, path = repair.cheapest([codes])
        assert (cost, "".join(a for _, a in path)) == exhaustive(codes), codes


def test_segments_give_the_edits_of_one_search():
    rng = random.Random(6)
    for n in (7, 30, 90, 400):
        for _ in range(12):
            codes = "".join(rng.choices("suaxSUAoO", weights=[1, 6, 4, 1, 1, 2, 1, 1, 1], k=n))
            cost, path = repair.cheapest([codes])
            for size in (1, 5, 64):
                parts = [codes[i : i + size] for i in range(0, n, size)]
                cut_cost, cut_path = repair.cheapest(parts)
                assert (cut_cost, "".join(a for _, a in cut_path)) == (cost, path[0][1])


def repaired(spark, rows):
    turns, findings = repair.repair(spark.createDataFrame(rows, TURNS))
    said = {}
    for t in sorted(turns.collect(), key=lambda t: (t.conv_id is not None, t.conv_id, t.place, t.step)):
        said.setdefault(t.conv_id, []).append((t.role, t.text))
    hashes = {r.conv_id: r.repaired_sha256 for r in repair.digests(turns).collect()}
    assert hashes == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in ts).encode()).hexdigest() for c, ts in said.items()}
    return said, {r.conv_id: r.asDict() for r in findings.collect()}


def test_faults_and_repairs_of_small_conversations(spark):
    said, found = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        # A repeated question, then no answer.
        (2, 0, "user", "What?"), (2, 0, "user", "What?"), (2, 5, "user", "Are you there?"),
        # An empty answer.
        (3, 3, "user", "Well."), (3, 4, "assistant", " \n"),
        # Nothing to keep.
        (4, None, None, None),
        (None, 1, "user", "No id."), (None, 2, "assistant", "cut off"),
    ])
    assert said[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]
    assert found[1] == {"conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KKK"}
    # Deleting the copy (4) and giving the last row the other role (3) is cheapest.
    assert found[2] == {"conv_id": 2, "gaps": 4, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 7, "audit": "KDR"}
    assert said[2] == [("user", "What?"), ("assistant", "Are you there?")]
    assert found[3]["audit"] == "KDI" and said[3] == [("user", "Well."), ("assistant", "")]
    assert found[4] == {"conv_id": 4, "gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 4, "audit": "D"} and 4 not in said
    assert found[None]["truncated"] == 1 and found[None]["cost"] == 3 and said[None][1] == ("assistant", "cut off")


def test_a_long_conversation_and_an_empty_table(spark):
    said, found = repaired(spark, [(7, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(700) if i != 301])
    assert found[7]["audit"] == "K" * 301 + "I" + "K" * 398 and found[7]["gaps"] == 1 and found[7]["cost"] == 3
    assert len(said[7]) == 700 and said[7][301] == ("assistant", "")
    assert repaired(spark, []) == ({}, {})
