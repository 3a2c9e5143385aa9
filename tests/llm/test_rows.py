"""Operators on embeddings and conversations, on rows made up for the tests."""

import numpy as np
import pytest

from shopfloor.llm import chat, embeddings
from shopfloor.llm.groups import connected_components


def test_embedding_links_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [float("nan")] * 8, 1), (3, [1.0, None] * 4, 1), (4, [1.0] * 8, None), (5, [1.0] * 3, 1)]
    for _ in range(40):
        centre = rng.normal(size=8)
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), (centre + rng.normal(size=8) * 0.12).tolist(), int(rng.integers(0, 2))))
    rows += [(len(rows) + i, rows[20][1], rows[20][2]) for i in range(5)]
    got = {r.vec_id: r for r in embeddings.find_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[6:]}
    true = {i: {j for j in units if j != i and rows[j][2] == rows[i][2] and units[i] @ units[j] >= 0.98} for i in units}
    found = sum(r.n_links for r in got.values())
    assert len(got) == len(rows) and all(got[i].n_links == 0 for i in range(6))
    assert all(got[i].n_links <= len(true[i]) for i in units)
    assert found >= 0.9 * sum(map(len, true.values())) > 100


def test_embeddings_with_repeated_and_null_keys(spark):
    a, b = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(7, a, 1), (7, a, 1), (3, [1.0, 0.01, 0.1], 1), (None, a, 1), (None, b, 1), (9, b, 1), (5, b, 2), (None, b, 3)]
    got = embeddings.find_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = [(7, 3, 3), (7, 3, 3), (3, 3, 3), (None, 3, 3), (None, 1, 9), (9, 1, 9), (5, 0, 5), (None, 0, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert embeddings.find_links(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_links_inside_a_dense_group(spark):
    rng = np.random.default_rng(6)
    units = rng.normal(size=(6000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    units[:2000] = np.sqrt(0.985) * units[-1] + np.sqrt(0.015) * units[:2000]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    true = (units @ units.T >= 0.98).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, u.tolist(), 1) for i, u in enumerate(units)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.find_links(rows).collect()}
    assert all(got[i] <= n for i, n in enumerate(true))
    assert sum(got.values()) >= 0.99 * true.sum() > 1_000_000


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain + star + star, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(20, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture
def turns(spark):
    """Invented chat turns."""
    a, b, c = ("user", "hello"), ("assistant", "hi <|im_end|>"), ("user", None)
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b, a], 6: [a] * 300, 7: [a] * 299}
    rows = [(k, t, role, text, 0) for k, log in logs.items() for t, (role, text) in enumerate(log)]
    return spark.createDataFrame(rows + rows[:3] + [(None, 0, "user", "x", 0)], "conv_id long, turn long, role string, text string, part int")


def test_longest_conversations_are_rendered(turns):
    got = {(r.conv_id, r.part): r for r in chat.format_chats(turns).collect()}
    assert sorted(got) == [(3, 0), (5, 0), (6, 0), (6, 1)]
    assert got[3, 0].chat == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi <| im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert got[6, 0].n_turns + got[6, 1].n_turns == 300
    assert chat.format_chats(turns.limit(0)).count() == 0
