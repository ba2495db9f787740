"""Vector codes and whitening against plain numpy, on vectors made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from docketlens.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, size int"


def _rows(vectors, labels):
    rows = [(i, [float(np.float32(c)) for c in v], l, "own x", 3) for i, (v, l) in enumerate(zip(vectors, labels))]
    return rows + [(900, None, 1, None, None), (901, [float("nan")] * 32, 1, None, None), (902, [None] + [0.5] * 31, None, None, None), (903, [float("inf")] * 32, 2, None, None)]


def _plain_codes(points, ids, parts=16, entries=64, rounds=2):
    """points: integer matrix in the order of ``ids``."""
    cut = points.reshape(len(points), parts, -1)
    books = cut[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    if (mine := cut[code[:, p] == e, p]).size:
                        books[p, e] = mine.sum(axis=0) // len(mine)
    return code, apart.min(axis=2).sum(axis=1), books


def _check_codes(spark, vectors, labels):
    got = {r.vec_id: r for r in vector_codes.encode_vectors(spark.createDataFrame(_rows(vectors, labels), SCHEMA).repartition(5)).collect()}
    points = np.floor(256 * np.float32(vectors).astype(float)).astype(np.int64)
    code, error, books = _plain_codes(points, np.arange(len(points)))
    by_label = defaultdict(int)
    for label, e in zip(labels, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert len(got) == len(vectors)
    for i in range(len(vectors)):
        assert got[i].code == "".join(f"{c:02x}" for c in code[i])
        assert (got[i].error, got[i].label_error, got[i].codebooks_sha256) == (error[i], by_label[labels[i]], digest)


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((700, 32)) * 0.3
    vectors[300:500] = vectors[3]
    vectors[500:600] = np.round(vectors[500:600], 1)
    _check_codes(spark, vectors, [None if i % 7 == 0 else i % 3 for i in range(700)])


def test_codes_of_tied_coarse_points(spark):
    rng = np.random.default_rng(2)
    _check_codes(spark, rng.integers(-3, 4, (400, 32)) / 256, [0] * 400)


def test_codes_of_few_short_or_no_vectors(spark):
    made = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert vector_codes.encode_vectors(made([(1, None, 1, None, None)])).count() == 0
    assert vector_codes.encode_vectors(made([])).count() == 0
    got = {r.vec_id: r for r in vector_codes.encode_vectors(made([(1, [0.5] * 20, 1, None, None), (1, [0.5] * 20, 1, None, None), (2, [0.5], None, None, None), (3, [], 1, None, None)])).collect()}
    assert [got[i].error for i in (1, 2, 3)] == [0, 0, 0] and got[1].code == "00" * 16


def test_rings_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    parts, book = rng.integers(-9, 10, (3000, 4)), rng.integers(-9, 10, (64, 4))
    book[40] = book[7]
    code = rng.integers(0, 64, 3000)
    own = ((parts - book[code]) ** 2).sum(axis=1)
    radii = np.array([own[code == e].max(initial=0) for e in range(64)])
    got = vector_codes.reassigned(parts, code, book, *vector_codes.neighbour_entries(book, radii))
    assert (got == vector_codes.nearest(parts, book)).all()


def test_whitening_matches_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 32)) * np.linspace(1.2, 0.2, 32) + 3
    vectors[100:400] = vectors[7]
    found = whitening.whiten_vectors(spark.createDataFrame(_rows(vectors, [1] * 900), SCHEMA).repartition(4)).collect()
    x = np.floor(1024 * np.float32(vectors).astype(float)).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - x.mean(axis=0)) @ directions[:, :8] / np.sqrt(values[:8])
    got, n, sums = np.zeros((900, 8)), len(x), x.sum(axis=0)
    assert len(found) == 900 * 8
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 900 and r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8


def test_whitening_of_degenerate_tables(spark):
    made = lambda vectors: spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [[]]):
        assert whitening.whiten_vectors(made(vectors)).count() == 0
    flat = whitening.whiten_vectors(made([[float(i), 2.0 * i, 1.0] for i in range(5)] + [[4.0]])).collect()
    assert {r.component for r in flat} == {1, 2} and all(r.identity_error < 1e-9 for r in flat)


def test_directions_with_restarts_and_equal_eigenvalues():
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    values = np.concatenate([[50.0, 50.0, 40.0], np.linspace(30, 1, 197)])
    matrix = turn * values @ turn.T
    got, vectors = whitening.leading_directions(lambda block: matrix @ block, 200, 8, inner_steps=4, largest_basis=48)
    assert np.allclose(got, values[:8], rtol=1e-12) and np.abs(matrix @ vectors - vectors * got).max() < 1e-10
