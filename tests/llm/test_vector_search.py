"""Top-k search and hard negatives against brute force on made-up vectors."""

import numpy as np
import pytest

from isobar.llm import negatives, products, search

VECTORS = "vec_id long, label long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def rows():
    """Random vectors with a cluster of near copies, many exact copies, ties and odd rows."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 8)) / 3
    base[100:200] = base[100] + rng.normal(size=(100, 8)) / 200
    base[200:260] = base[200]
    base[300:340] = np.round(base[300:340] * 2) / 2
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in v], "x") for i, v in enumerate(base)]
    odd = [None, [None] + [0.5] * 7, [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8, [1.0] * 3, []]
    return rows + [(1000 + 20 * i, 1, v, None) for i, v in enumerate(odd)] + [(None, 1, [0.1] * 8, None), (1200, None, [0.1] * 8, None)]


def usable(rows, scale):
    return [(i, label, np.floor(np.array(v) * scale).astype(int)) for i, label, v, _ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]


@pytest.fixture(params=[(2048, 8192), (16, 150)])
def blocks(request, monkeypatch):
    """Whole tables in one block, or several small blocks."""
    monkeypatch.setattr(products, "ASKING_ROWS", request.param[0])
    monkeypatch.setattr(products, "SEARCHED_ROWS", request.param[1])


@pytest.mark.parametrize("head", [128, 12])
def test_top_k_equals_brute_force(spark, rows, blocks, head, monkeypatch):
    monkeypatch.setattr(search, "HEAD_ROWS", head)
    table = spark.createDataFrame(rows, VECTORS)
    got = search.top_k(table.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"), table, k=7, scale=64)
    kept, expected = usable(rows, 64), set()
    for query, _, v in kept:
        if query % 20 == 0:
            scored = sorted((-int(v @ w), i) for i, _, w in kept if i != query and len(w) == len(v))
            expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:7], 1)}
    found = [tuple(r) for r in got.select("query_id", "rank", "vec_id", "score").collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_hard_negatives_equal_brute_force(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 16)
    table = spark.createDataFrame(rows, VECTORS)
    got = negatives.mine(table.where("vec_id % 10 = 0"), table, scale=256)
    kept, expected = [r for r in usable(rows, 256) if r[1] is not None], set()
    for anchor, label, v in kept:
        if anchor % 10 == 0:
            scored = sorted((-int(v @ w), i, other) for i, other, w in kept if i != anchor and len(w) == len(v))
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
                expected |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    found = [tuple(r) for r in got.collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_large_numbers_stay_exact_and_empty_tables_give_nothing(spark):
    big = [(i, 1, [2.0**28 + i, 1.0], "") for i in range(5)]
    table = spark.createDataFrame(big, VECTORS)
    got = search.top_k(table.withColumnRenamed("vec_id", "query_id").where("query_id = 0"), table, k=2, scale=1)
    assert [tuple(r)[2:] for r in got.orderBy("rank").collect()] == [(4, 2**28 * (2**28 + 4) + 1), (3, 2**28 * (2**28 + 3) + 1)]
    none = table.where("false")
    assert search.top_k(none.withColumnRenamed("vec_id", "query_id"), none, k=2, scale=1).count() == 0
    assert negatives.mine(none, none, scale=1).count() == 0
