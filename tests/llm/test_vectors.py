"""Vector operators against comparisons of all pairs, on small tables made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopstream.llm import hard_negatives, range_join

SCHEMA = "vec_id bigint, embedding array<double>, label int, low string, cell string, score string, n string, block string"
#: Vectors that take no part, each with its own fault.
FAULTY = [None, [], [1.0], [None] * 6, [math.nan] + [1.0] * 5, [math.inf] + [1.0] * 5]


def vector_table(spark, vectors, labels=None):
    """Vectors with extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, v, None if labels is None else labels[i], *"abcde") for i, v in enumerate(vectors)], SCHEMA)


def clustered(seed, n, length=6):
    """Loose and tight clusters, one of them with a third of all rows, equal rows among them."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, length))
    of = np.where(draw.random(n) < 0.33, 0, draw.integers(1, 12, n))
    rows = centres[of] + draw.normal(size=(n, length)) * draw.choice([0, 0.02, 0.2, 0.5], n)[:, None]
    return (rows * draw.uniform(0.5, 2, n)[:, None]).tolist()


@pytest.mark.parametrize("block", [40, 8192])
def test_range_join_matches_all_pairs(monkeypatch, spark, block):
    monkeypatch.setattr(range_join, "BLOCK_ROWS", block)
    vectors = clustered(1, 700) + [[0.0] * 6] + FAULTY
    rows = np.array(vectors[:700])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.95
    groups = np.arange(700)
    while not np.array_equal(groups, lower := np.where(near, groups, 700).min(axis=1)):
        groups = lower
    expected = {i: (int(near[i].sum()) - 1, int(groups[i])) for i in range(700)} | {i: (0, i) for i in range(700, len(vectors))}
    got = range_join.near_vectors(vector_table(spark, vectors)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected and len(got) == len(vectors)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_range_join_prunes_cells():
    """Clusters far apart: hardly any vector visits another cell."""
    rows = range_join.unit(np.repeat(np.eye(40), 50, axis=0) + np.random.default_rng(2).normal(size=(2000, 40)) * 0.01)
    pivots = range_join.choose_pivots(rows[np.random.default_rng(3).permutation(2000)], 100_000, 0.3)
    own, core, visits = range_join.place(rows, pivots, 0.3)
    assert len(pivots) > 30 and core.all() and not visits.any() and len(set(own)) == 40


def test_range_join_of_odd_tables(spark):
    assert range_join.near_vectors(vector_table(spark, [])).count() == 0
    assert [r["n_links"] for r in range_join.near_vectors(vector_table(spark, FAULTY[:1] + [[0.0, 0.0]])).collect()] == [0, 0]
    same = vector_table(spark, [[1.0, 2.0]] * 3)
    got = {tuple(r) for r in range_join.near_vectors(same.unionByName(same)).collect()}
    assert got == {(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)}


def plain_negatives(vectors, labels, anchors):
    rows = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors) if labels[i] is not None}
    for a in anchors:
        if a not in rows:
            continue
        scores = sorted((-sum(x * y for x, y in zip(rows[a], r)), i) for i, r in rows.items() if i != a)
        for p, positive in [x for x in scores if labels[x[1]] == labels[a]][:5]:
            fit = [(n, i) for n, i in scores if labels[i] != labels[a] and -50 * p <= -100 * n <= -95 * p][:3]
            yield from ((a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1))


@pytest.mark.parametrize(("block", "anchors", "scale"), [(64, 8, 1), (16_384, 2_048, 1), (64, 2_048, 3e5)])
def test_hard_negatives_match_all_pairs(monkeypatch, spark, block, anchors, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    vectors = [[scale * x for x in v] for v in clustered(4, 400)] + [[0.0] * 6, [-1.0] * 6]
    labels = [None if i % 31 == 0 else i * i % 4 for i in range(len(vectors) + len(FAULTY))]
    got = hard_negatives.hard_negatives(vector_table(spark, vectors + FAULTY, labels), anchors="vec_id % 10 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(vectors, labels, range(0, len(vectors), 10)))


def test_search_stops_before_the_end():
    """One long component decides: the threshold settles the search after few rows."""
    draw = np.random.default_rng(5)
    rows = np.hstack([draw.integers(-1000, 1000, (5000, 1)), draw.integers(-2, 2, (5000, 3))]).astype(float)
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), rows)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, rows):
            Counted.read += len(rows)
            return np.asarray(self)[rows]

    lists.rows = rows.view(Counted)
    (places, scores), = lists.search(np.array([9.0, 1, -1, 0]), np.ones(5000, bool), [-1e9], [1e9], 5)
    assert Counted.read < 2500
    expected = np.lexsort((np.arange(5000), -(rows @ [9.0, 1, -1, 0])))[:5]
    assert places.tolist() == expected.tolist()


def test_hard_negatives_of_odd_tables(spark):
    assert hard_negatives.hard_negatives(vector_table(spark, []), "true").count() == 0
    assert hard_negatives.hard_negatives(vector_table(spark, FAULTY, [1] * 6), "true").count() == 0
    far = vector_table(spark, [[1e300, 1.0], [1.0, 1.0], [1.0, 1.0], [0.8, 0.8]], [0, 0, 0, 1])
    got = hard_negatives.hard_negatives(far.unionByName(far), "vec_id < 2").collect()
    assert [(r["anchor_id"], r["positive_id"], r["negative_id"]) for r in got] == [(1, 2, 3)]
