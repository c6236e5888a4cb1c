"""Links and groups of vectors against a comparison of all pairs."""

import numpy as np
import pytest

from deliverylens.llm.near_vectors import bucket_keys, hadamard, near_vectors


def test_hadamard_keeps_lengths_and_inverts_itself():
    rows = np.random.default_rng(0).normal(size=(5, 32))
    assert np.allclose(hadamard(hadamard(rows)) / 32, rows)


def test_equal_directions_share_buckets_and_others_rarely_do():
    rows = np.random.default_rng(1).normal(size=(300, 20))
    keys = bucket_keys(rows, 4, 3)
    assert (keys == bucket_keys(rows * 2, 4, 3)).all()
    assert len(np.unique(keys[:, 0, 0])) > 280


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_links_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 64))
    rows = np.concatenate([c + rng.normal(size=(n, 64)) * 0.12 for c, n in zip(centres, [90, 20, 9, 5, 3, 2, 2, 1, 1, 1, 1, 1])])
    rows = np.concatenate([rows, rows[:4], rows[100:101] * 2]).astype(np.float32)
    ids = rng.permutation(len(rows)).tolist()
    df = spark.createDataFrame([(i, r.tolist()) for i, r in zip(ids, rows)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in near_vectors(df, block_rows=block_rows).collect()}
    wide = rows.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = near.sum(1)
    links = np.array([got[i].n_links for i in ids])
    assert (links <= want).all() and links.sum() >= 0.99 * want.sum()
    label = np.array(ids)
    for _ in range(len(rows)):
        label = np.minimum(label, np.where(near, label, len(rows)).min(1))
    assert [got[i].component_id for i in ids] == label.tolist()
    assert all(got[i].kept == (i == c) for i, c in zip(ids, label))


def test_odd_rows(spark):
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0]), (None, [1.0, 0.01]), (7, [0.0, 0.0]), (8, None), (9, []),
            (10, [1.0, None]), (11, [float("nan"), 1.0]), (12, [float("inf"), 1.0]), (13, [1.0, 0.0, 0.0]), (14, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, keys string")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect()))
    assert got == [(0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (5, 3, 3, False)] + [
        (i, 0, i, True) for i in (7, 8, 9, 10, 11, 12, 13, 14)]
    assert near_vectors(df.limit(0)).count() == 0
