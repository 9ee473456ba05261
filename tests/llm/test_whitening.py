"""Whitened embeddings, against the eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from loanlens.llm.whitening import bidiagonalised, whitened, whitened_embeddings


def products(x):
    return lambda own, earlier: (x.T @ (x @ own), (x @ own).T @ (x @ own), (x @ earlier).T @ (x @ own))


@pytest.mark.parametrize("scales", [np.linspace(1, 9, 40), [5] * 25 + [1] * 75, [3] * 90, [4, 0, 2, 0, 1], [7] + [1e-9] * 4, [0, 0]])
def test_bidiagonalisation_finds_the_largest_values(scales):
    """Also with more equal values than a block has vectors, and with directions that hold nothing."""
    rng = np.random.default_rng(1)
    dims, wanted = len(scales), min(32, len(scales))
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    x = np.linalg.qr(rng.standard_normal((300, dims)))[0] * scales @ turn
    values, directions = bidiagonalised(products(x), dims, wanted)
    true = np.sort(scales)[::-1][:wanted]
    true = true[true > 1e-6 * max(true)]
    assert np.allclose(values, true, rtol=1e-10)
    assert np.allclose(np.linalg.norm(x @ directions, axis=0), true, rtol=1e-10)
    assert np.allclose(directions.T @ directions, np.eye(len(true)), atol=1e-12)


def check(rows, ids, x):
    n, off = len(x), len(x) * x - x.sum(0)
    variance, vectors = np.linalg.eigh((off / n).T @ (off / n) / n)
    order = [k for k in np.argsort(-variance)[:32] if variance[k] > 1e-12 * variance.max()]
    wanted = off / n @ vectors[:, order] / np.sqrt(variance[order])
    rows = sorted(rows, key=lambda r: (r[0], r.component))
    assert [(r[0], r.component) for r in rows] == [(i, k + 1) for i in sorted(ids) for k in range(len(order))]
    places = np.argsort(ids, kind="stable")
    found = np.array([r.whitened for r in rows]).reshape(n, -1)
    signs = np.sign((found * wanted[places]).sum(0))
    assert np.allclose(found * signs, wanted[places], atol=1e-7)
    assert np.allclose([r.explained for r in rows[: len(order)]], variance[order] / variance.sum(), rtol=1e-9)
    assert [r.deviation for r in rows[:: len(order)]] == (off**2).sum(1)[places].tolist()
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9


def test_odd_embeddings_match_the_covariance(spark, data_dir):
    table = [r for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()]
    table = [(r.vec_id, r.embedding) for r in table if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(np.array([v for _, v in table]) * 64).astype(np.int64) + 1_000_000
    check(whitened_embeddings(spark, f"{data_dir}/odd").collect(), [i for i, _ in table], x)


def test_few_rows_other_lengths_and_none(spark):
    def run(rows):
        return whitened(spark.createDataFrame(rows, "id bigint, vector array<double>")).collect()

    rows = [(1, [1.0, 2.0, 5.0]), (2, [4.0, 2.0, 5.0]), (3, [1.0, 9.0, 5.0]), (4, None), (5, [1.0])]
    check(run(rows), [1, 2, 3], np.array([v for _, v in rows[:3]]).astype(np.int64))
    assert run([]) == [] and run([(1, [3.0, 4.0])]) == [] and run([(1, [])]) == []
    assert {r.deviation for r in run([(1, [0.0]), (2, [4e9])])} == {None}
