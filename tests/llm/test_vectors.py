"""Vector searches against a full comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradecredit.llm import vectors as blocks
from tradecredit.llm.collision_search import nearest_by_collisions
from tradecredit.llm.pivot_search import choose_pivots, lift, pivot_distances, pivot_positions, top_k_inner_product

ODD = [(900, None), (901, [1.0, None, 2.0]), (902, [1.0, float("nan"), 2.0]), (903, [float("inf"), 0.0, 0.0]), (904, [0.0, 0.0, 0.0]), (905, [0.5])]
SCHEMA = "vec_id long, embedding array<double>, score string, rank string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = [(i, rng.normal(size=3).round(2).tolist()) for i in range(300)]
    made += [(i, made[7][1]) for i in range(300, 340)]
    return [(i, v, "x", None) for i, v in [*made, *made[:5], *ODD]]


def usable(rows, zero):
    found = {i: np.array([*v, 0, 0][:3]) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all()}
    return {i: v for i, v in found.items() if zero or v.any()}


def expected(vectors, every, k):
    ids = np.array(sorted(vectors))
    matrix = np.stack([vectors[i] for i in ids])
    out = []
    for q in ids[ids % every == 0]:
        scores = (matrix * vectors[q]).sum(1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out += [(int(q), r, int(ids[i]), scores[i]) for r, i in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("cells", [1 << 19, 192])
def test_exact_search_equals_full_comparison(spark, rows, monkeypatch, cells):
    monkeypatch.setattr(blocks, "BLOCK_CELLS", cells)
    got = top_k_inner_product(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, k=5, scale=256)
    whole = {i: np.floor(256 * v) for i, v in usable(rows, zero=True).items()}
    assert sorted(map(tuple, got.collect())) == expected(whole, 50, 5)


def test_exact_search_of_few_vectors_finds_k_others(spark):
    made = [(i, v, "x", None) for i, v in enumerate(np.random.default_rng(8).normal(size=(10, 3)).round(2).tolist())]
    got = top_k_inner_product(spark.createDataFrame(made, SCHEMA), F.col("vec_id") >= 0, k=5, scale=256)
    whole = {i: np.floor(256 * np.array(v)) for i, v, *_ in made}
    assert sorted(map(tuple, got.collect())) == expected(whole, 1, 5)


def test_exact_search_keeps_every_digit_of_large_scores(spark):
    made = [(i, v.tolist(), "x", None) for i, v in enumerate(np.random.default_rng(4).normal(size=(200, 8)) * 2e6)]
    got = top_k_inner_product(spark.createDataFrame(made, SCHEMA), F.col("vec_id") % 50 == 0, k=5, scale=256).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, *_ in made}
    assert max(r.score for r in got) > 2**53
    assert sorted(map(tuple, got)) == expected(whole, 50, 5)


def test_position_bounds_hold_and_beat_each_pivot_alone():
    rng = np.random.default_rng(5)
    made = rng.normal(size=(200, 16))
    norm2 = (made**2).sum(1).max()
    lifted = lift(made, norm2)
    pivots = choose_pivots(lifted, 8)
    table = pivot_distances(lifted, pivots)
    at = pivot_positions(table, pivot_distances(pivots, pivots))
    bound = np.sqrt(((at[:, None] - at) ** 2).sum(2))
    true = np.sqrt(((lifted[:, None] - lifted) ** 2).sum(2))
    alone = np.abs(np.sqrt(table)[:, None] - np.sqrt(table)).max(2)
    assert (bound <= true + 1e-6).all() and (bound >= alone - 1e-6).all()


def test_collision_search_finds_nearest_with_exact_scores(spark, rows):
    got = nearest_by_collisions(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=20).collect()
    vectors = usable(rows, zero=False)
    want = expected(vectors, 20, 20)
    assert len(got) == len(want)
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-12 for r in got)
    scores = {(q, r): s for q, r, _, s in want}
    assert np.mean([r.score >= scores[r.query_id, r["rank"]] - 1e-12 for r in got]) >= 0.9


def test_collision_search_recall_on_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    got = {(r.query_id, r.vec_id) for r in nearest_by_collisions(table, F.col("vec_id") % 200 == 0, k=20).collect()}
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    want = {(q, v) for q, _, v, _ in expected(vectors, 200, 20)}
    assert len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("scale", [1, 1e20])
def test_collision_search_recall_on_vectors_of_unequal_norms(spark, scale):
    made = np.random.default_rng(6).normal(size=(600, 64)) * scale
    got = nearest_by_collisions(spark.createDataFrame([(i, v.tolist(), "", "") for i, v in enumerate(made)], SCHEMA), F.col("vec_id") % 20 == 0, k=20)
    want = {(q, v) for q, _, v, _ in expected(dict(enumerate(made)), 20, 20)}
    assert len({(r.query_id, r.vec_id) for r in got.collect()} & want) >= 0.97 * len(want)


@pytest.mark.parametrize("search", [top_k_inner_product, nearest_by_collisions])
def test_few_and_no_vectors(spark, search):
    assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0, k=3).count() == 0
    assert search(spark.createDataFrame([(900, None, "", "")], SCHEMA), F.col("vec_id") % 2 == 0, k=3).count() == 0
    two = spark.createDataFrame([(0, [1.0], "", ""), (1, [2.0], "", "")], SCHEMA)
    assert [r.vec_id for r in search(two, F.col("vec_id") == 0, k=3).collect()] == [1]
