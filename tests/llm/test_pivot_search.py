"""Tests that pivot search matches brute force and prunes most vectors in clustered data."""

import math

import numpy as np
import pytest

from flagfall.llm import queries, sql
from flagfall.llm.pivot_search import Hits, PivotBlock, PivotIndex, quantize
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.support import table, with_conflicting_columns


def build_index(spark, rows, **options):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(table("embeddings", rows))
    )
    return PivotIndex.build(quantize(embeddings_df), **options)


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(64 * float(np.float32(x))) for x in embedding]
        for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scores = [
            (
                vec_id,
                max(-(2**63), min(2**63 - 1, sum(map(math.prod, zip(query, vector))))),
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(top_k, 1))


def generate_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, dimensions))
    return centroids[rng.integers(40, size=count)] + rng.normal(
        0, 0.05, (count, dimensions)
    )


def test_nearest_vectors_match_sql(spark, small_data):
    result_df = queries.nearest_vectors(spark, small_data)
    assert assert_matches_sql(result_df, sql.NEAREST_VECTORS, small_data) > 0


@pytest.mark.parametrize(
    ("indexed", "asked"), [(250, 300), (35, 90)], ids=["blocks", "strips"]
)
def test_tiled_search_matches_brute_force_with_ties_and_varying_norms(
    spark, indexed, asked
):
    points = generate_clustered_vectors(400, 3) * np.random.default_rng(1).uniform(
        0.1, 3, (400, 1)
    )
    rows = list(enumerate([*points.tolist(), *[[1.0, 1.0, 1.0]] * 200], -300))
    index = build_index(spark, rows, pivots=6, block_rows=indexed)
    assert_rows_equal(
        index.search(index.vectors(), 5, block_rows=asked), brute_force_top_k(rows, 5)
    )


def test_search_handles_edge_case_vectors(spark):
    rows = list(
        enumerate([[], [0.0], [-0.001, 2.0], [1.0, 2.0, 3.0], [1e9, 1.0], [-1e12, 7e5]])
    )
    invalid_rows = [
        (10, None),
        (11, [None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (None, [1.0]),
    ]
    index = build_index(spark, [*rows, *invalid_rows, rows[2]])
    assert_rows_equal(index.search(index.vectors(), 20), brute_force_top_k(rows, 20))
    with pytest.raises(ValueError, match="positive"):
        index.search(index.vectors(), 0)


def test_bounds_prune_most_clustered_vectors(spark):
    points = generate_clustered_vectors(4000, 16)
    index_table = (
        build_index(spark, enumerate(points.tolist())).table.toArrow().sort_by("vec_id")
    )
    vectors = np.array(index_table["vector"].to_pylist())
    block = PivotBlock(index_table, vectors[:50])
    for query in vectors[:50]:
        assert (
            block.best(query, 10, None)[1].tolist() == sorted(vectors @ query)[:-11:-1]
        )
    assert block.scored < 0.1 * 50 * len(vectors)


def test_prior_hits_can_prune_entire_block(spark):
    index_table = build_index(
        spark, enumerate(generate_clustered_vectors(500, 4).tolist())
    ).table.toArrow()
    query = np.array([64, 0, 0, 0])
    block = PivotBlock(index_table, query[None])
    prior_hits = Hits(np.array([900, 901]), np.full(2, 10**6))
    assert (
        block.best(query, 2, None, prior_hits).ids.tolist() == [900, 901]
        and block.scored == 0
    )
    assert len(block.best(query, 3, None, prior_hits).ids) == 3
