"""Whitening, against plain numpy on the distinct vectors."""

import math

import numpy as np
import pytest

from hearthcast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int, weight int, id int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, 3) for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with repeated, null and unusable ones."""
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    found = [(i, v.tolist()) for i, v in enumerate(base)]
    found += [(100 + i, base[0].tolist()) for i in range(30)] + [(None, base[1].tolist()), (7, base[7].tolist())]
    return found + [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [math.nan] * 5), (203, [math.inf] * 5)]


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, rows, by_count):
    good = [(i, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, v in rows if i is None or i < 200]
    distinct, counts = np.unique([x for _, x in good], axis=0, return_counts=True)
    weights = counts if by_count else np.ones(len(distinct), int)
    n, sums = int(weights.sum()), weights @ distinct
    centred = distinct - sums / n
    spread = np.linalg.eigvalsh(centred.T @ (centred * weights[:, None]) / n)[::-1]

    found = whiten(vectors(spark, rows), by_count=by_count).collect()
    assert sorted(str(r["vec_id"]) for r in found) == sorted(str(i) for i, _ in good)
    expected = {}
    for i, x in good:
        expected.setdefault(i, int(((n * x - sums) ** 2).sum()))
    for r in found:
        assert r["n"] == n and r["deviation"] == expected[r["vec_id"]] and r["identity_error"] < 1e-9
        assert np.allclose(r["explained"], spread[:4] / spread.sum())
    # Distances on all components are those of the centred vectors, scaled by the inverse covariance.
    whole = whiten(vectors(spark, rows), n_components=5, by_count=by_count).collect()
    inverse = np.linalg.inv(centred.T @ (centred * weights[:, None]) / n)
    by_id = dict(good)
    for r in whole:
        x = by_id[r["vec_id"]] - sums / n
        assert math.isclose(np.dot(r["whitened"], r["whitened"]), x @ inverse @ x, rel_tol=1e-6)


def test_large_values_stay_exact(spark):
    found = whiten(vectors(spark, [(1, [3e7, 0.0]), (2, [-3e7, 1.0]), (3, [1e12, 5.0])])).collect()
    xs = {i: [int(np.float32(a)) * 256, b * 256] for i, a, b in ((1, 3e7, 0), (2, -3e7, 1), (3, 1e12, 5))}
    sums = [sum(x[d] for x in xs.values()) for d in (0, 1)]
    for r in found:
        assert int(r["deviation"]) == sum((3 * x - s) ** 2 for x, s in zip(xs[r["vec_id"]], sums))


@pytest.mark.parametrize("rows, n", [([], 0), ([(1, None)], 0), ([(1, [])], 1), ([(1, [0.5, 1.0])], 1),
                                     ([(1, [0.5, 0.0]), (2, [0.5]), (3, [])], 3)])
def test_tables_with_little_or_no_variance(spark, rows, n):
    found = whiten(vectors(spark, rows)).collect()
    assert len(found) == n and all(len(r["whitened"]) <= 1 for r in found)
