"""Links between embeddings against all pairs."""

import numpy as np
import pytest

from lakeforge.llm import vector_duplicates
from lakeforge.llm.vector_duplicates import choose_buckets, link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, similarity):
    """Number of links and smallest connected id of every row, by comparing each pair."""
    ids = [r[0] for r in rows]
    lead, links, units = list(range(len(rows))), [0] * len(rows), []
    for _, vector, label in rows:
        good = label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        exact = np.array(vector, np.float32).astype(float) if good else None
        units.append(exact / np.linalg.norm(exact) if good else None)

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            same = units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j])
            if same and units[i] @ units[j] >= similarity:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                lead[b] = a
    return {ids[i]: (links[i], ids[root(i)], root(i) == i) for i in range(len(rows))}


def made_up_vectors(dims=24, count=700):
    """Random vectors, groups around some of them at all distances, copies and unusable rows."""
    draw = np.random.default_rng(8)
    rows = []
    for k in range(count):
        vector = draw.standard_normal(dims)
        if k % 2 and k > 20:
            base = np.array(rows[k % 17][1], float)
            vector = base / np.linalg.norm(base) + vector / np.linalg.norm(vector) * draw.uniform(0, 0.5)
        if k % 10 == 4:
            vector = np.array(rows[k // 30][1]) * (3 if k % 20 == 4 else 1)
        rows.append((k, [float(np.float32(x)) for x in vector], 1 if k % 3 else 2))
    nothing = [None, [], [0.0] * dims, [float("nan")] * dims, [float("inf")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1)]
    rows += [(count + k, v, 1) for k, v in enumerate(nothing)]
    rows += [(count + 20, rows[1][1], None), (count + 21, rows[1][1][:-1], 1), (count + 22, [2.0], 1), (count + 23, [-3.0], 1), (count + 24, [4.0], 1)]
    return rows


@pytest.mark.parametrize("block", [2048, 9])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    rows = made_up_vectors()
    found = link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == all_pairs(rows, 0.93)
    assert len(found) == len(rows) and sum(r.n_links for r in found) > 2000


def test_more_vectors_need_more_coordinates():
    depths = [choose_buckets(64, count, 0.93, 0.999, 2048)[0] for count in (1000, 1_000_000, 100_000_000)]
    assert depths == sorted(depths) and depths[0] == 1 < depths[-1]


def test_estimates_are_unbiased_and_bounds_hold():
    draw, dims = np.random.default_rng(2), 96
    one = vector_duplicates.unit_vectors(draw.standard_normal((2000, dims)))
    other = vector_duplicates.unit_vectors(0.93 * one + np.sqrt(1 - 0.93**2) * vector_duplicates.unit_vectors(draw.standard_normal((2000, dims))))
    one, other = one @ vector_duplicates.rotation(dims), other @ vector_duplicates.rotation(dims)
    code, factor = np.where(one > 0, 1.0, -1.0), np.abs(one).sum(1) / np.sqrt(dims)
    exact = (one * other).sum(1)
    estimate = (code * other).sum(1) / np.sqrt(dims) / factor
    assert abs((estimate - exact).mean()) < 0.002
    for k in np.flatnonzero(exact >= 0.93)[:200]:
        assert vector_duplicates.undecided(code[k : k + 1], factor[k : k + 1], other[k : k + 1], np.zeros(1), 0.93).all()
    far = vector_duplicates.undecided(code[:100], factor[:100], other[100:200], np.zeros(100), 0.93)
    assert far.mean() < 0.01


def test_odd_rows(spark):
    """No rows, NULL and repeated ids, and columns named like the results."""
    schema = SCHEMA + ", node int, n_links string, bucket int"
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [-1.0, 5.0]), (None, None)]
    found = link_vectors(spark.createDataFrame([(*r, 1, 0, "x", 0) for r in rows], schema)).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in found) == [
        ("7", 2, "7", True),
        ("7", 2, "7", True),
        ("None", 0, "None", True),
        ("None", 0, "None", True),
        ("None", 2, "7", False),
    ]
