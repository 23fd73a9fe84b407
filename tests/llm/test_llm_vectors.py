"""Vector compression and whitening against plain computations."""

import hashlib

import numpy as np
import pytest

from tableshift.llm import vector_codes, whitening

ODD = [None, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]


def vectors(spark, rows, extra=()):
    data = [(i, v, i % 3 or None, "x") for i, v in enumerate([*rows, *ODD, *extra])]
    return spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int, code string").repartition(3)


def test_exact_products_of_large_integers():
    rng = np.random.default_rng(0)
    for bits in (5, 20, 27):
        a, b = (rng.integers(-(1 << bits), 1 << bits, s) for s in ((7, 40), (40, 5)))
        assert (vector_codes.exact_product(a, b) == (a.astype(object) @ b.astype(object))).all()


def brute_force_codes(rows):
    """Lloyd's rounds with Python's integers."""
    x = [[int(np.floor(4096 * c)) for c in row] for row in rows]
    length = len(x[0]) // 8
    books = [[row[p * length:(p + 1) * length] for row in x[:16]] for p in range(8)]

    def nearest(row, p):
        part = row[p * length:(p + 1) * length]
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(6):
        chosen = [[nearest(row, p)[1] for row in x] for p in range(8)]
        for p in range(8):
            for j in range(len(books[p])):
                own = [row[p * length:(p + 1) * length] for row, c in zip(x, chosen[p]) if c == j]
                if own:
                    books[p][j] = [sum(c) // len(own) for c in zip(*own)]
    final = [[nearest(row, p) for p in range(8)] for row in x]
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    return (["".join(f"{i:02x}" for _, i in row) for row in final], [sum(e for e, _ in row) for row in final],
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("scale", [0.2, 3000.0])
def test_codes_equal_brute_force(spark, scale):
    rows = (np.random.default_rng(1).standard_normal((90, 16)) * scale).tolist()
    rows += [rows[0]] * 20 + [[0.0] * 16]
    got = {r.vec_id: r for r in vector_codes.compress_vectors(vectors(spark, rows)).collect()}
    codes, errors, digest = brute_force_codes(rows)
    assert sorted(got) == list(range(len(rows)))
    assert [got[i].code for i in range(len(rows))] == codes
    assert [got[i].error for i in range(len(rows))] == errors
    assert {r.codebooks_sha256 for r in got.values()} == {digest}
    for i, row in got.items():
        assert row.label_error == sum(e for j, e in enumerate(errors) if j % 3 == i % 3)


def test_codes_of_odd_tables(spark):
    few = vector_codes.compress_vectors(vectors(spark, [[1.0, 2.0, 3.0]], [[], [1e300] * 9])).collect()
    assert {r.vec_id for r in few} == {0, 5, 6} and all(r.error == 0 for r in few)
    assert vector_codes.compress_vectors(vectors(spark, [])).collect() == []


def check_whitened(got, rows, components=16):
    x = np.floor(64 * np.array(rows)) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    expected = (x - total / n) @ turn / np.sqrt(values)
    found = np.full((len(rows), components), np.nan)
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-10
        assert r.deviation == sum(int(n * a - b) ** 2 for a, b in zip(x[r.vec_id], total))
        assert abs(r.explained - values[r.component - 1] / (centred ** 2).sum() * n) < 1e-10
    sign = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * sign - expected).max() < 1e-8


def test_whitening_equals_dense_solution(spark):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((300, 48)) * np.linspace(2, 1, 48)).tolist()
    check_whitened(whitening.whiten_vectors(vectors(spark, rows + [rows[5]] * 50)).collect(), rows + [rows[5]] * 50)


def test_whitening_of_odd_tables(spark):
    # Three distinct vectors span two directions.
    rows = [[0.0, 0.0, 5.0], [1.0, 0.0, 5.0], [0.0, 3.0, 5.0], [1.0, 0.0, 5.0]]
    got = whitening.whiten_vectors(vectors(spark, rows)).collect()
    assert len(got) == 8
    check_whitened(got, rows, 2)
    assert len(whitening.whiten_vectors(vectors(spark, [[1.0], [1.0, 2.0], []])).collect()) == 2
    assert whitening.whiten_vectors(vectors(spark, [[1.0]] * 3)).collect() == []
    assert whitening.whiten_vectors(vectors(spark, [])).collect() == []
    far = whitening.whiten_vectors(vectors(spark, [[1e300, 0.0], [0.0, 1.0]])).collect()
    assert all(r.deviation is None for r in far) and len(far) == 2
