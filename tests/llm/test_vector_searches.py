"""Searches among vectors against all pairs, on random vectors."""

import numpy as np
import pytest

from shopfloor.llm import hard_negatives, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int"
ODD = [(None, [1.0] * 16, 1), (900_000, None, 1), (900_101, [0.0] * 16, 2), (900_200, [float("nan")] * 16, 1), (900_300, [None] * 16, 2), (900_400, [1.0] * 3, 3), (900_500, [], 1)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    out = [(i, (centres[i % 30] + rng.normal(size=16) * 0.6).astype(np.float32).tolist(), i % 4) for i in range(3000)]
    return out + [(3000 + i, out[0][1], 0) for i in range(900)]


@pytest.fixture
def table(spark, rows):
    every = rows + rows[:200] + ODD
    return spark.createDataFrame([(*r, "x", 1) for r in every], SCHEMA).repartition(4).cache()


def test_nearest_neighbours(table, rows, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 300)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 20)
    asked = table.where("vec_id % 50 = 0")
    got = {}
    for r in nearest.search(table, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for query in ids[::50]:
        score = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        true = [(score[i], ids[i]) for i in np.lexsort((ids, score)) if i != query][:10]
        assert len(got[query]) == 10 and all(s == pytest.approx(score[i]) for s, i in got[query])
        hits += len({i for _, i in true} & {i for _, i in got[query]})
    assert set(got) == set(ids[::50]) and hits >= 0.95 * 10 * len(got)
    assert got[3000] == [(0.0, 0), *((0.0, i) for i in range(3001, 3010))]
    assert nearest.search(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id in (1, 2, 50)")
    assert nearest.search(few, few).count() == 6


def test_chi_square_limit():
    draws = (np.random.default_rng(0).normal(size=(200_000, nearest.DIRECTIONS)) ** 2).sum(axis=1)
    assert (draws > nearest.chi_square_limit(0.05)).mean() == pytest.approx(0.05, abs=0.003)


def test_hard_negatives(table, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 700)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    got = {tuple(r) for r in hard_negatives.mine(table, table.where("vec_id % 100 = 0")).collect()}
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    codes = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    want = set()
    for a in ids[::100]:
        score = codes @ codes[a]
        ranked = np.lexsort((ids, -score))
        for p in [i for i in ranked if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in ranked if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:10], 1)}
    assert got == want and len(got) > 1000
    assert hard_negatives.mine(table.limit(0), table).count() == 0
