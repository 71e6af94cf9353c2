"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from flagfall.llm import jaccard_join, queries, shingles
from flagfall.llm.jaccard_join import JaccardJoin, hamming_lower_bound
from tests.compare import assert_rows_equal
from tests.llm.support import (
    brute_force_similar_pairs,
    documents,
    reference_connected_components,
    edge_case_rows,
    random_text,
    shingle_set,
    read_corpus_texts,
    with_conflicting_columns,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_edge_case_texts():
    """Generate a near-threshold cluster, a long edit chain, shared passages and very short texts."""
    rng = Random(0)
    base_text = random_text(rng, 90)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    words = [f"w{number}" for number in range(13)]
    return [
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(160)),
        *chain,
        *(f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(60)),
        *(" ".join(words[:length]) for length in (7, 8, 10, 13)),
        *["a b c", "A\tB  C", "a b", "a b c d", "É b", "é b", "word " * 9],
    ]


def expected_components(sets, threshold_pct):
    component_ids = reference_connected_components(
        sets, brute_force_similar_pairs(sets, threshold_pct)
    )
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_links_and_components_match_brute_force(strained, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "_TOKENS_PER_TILE", 1000)
    monkeypatch.setattr(shingles, "_HOT_SAMPLES", 1)
    rows = [*edge_case_rows(), *enumerate(make_edge_case_texts(), -1000)]
    sets = {
        doc_id: shingle_set(text, width) for doc_id, text in rows if doc_id is not None
    }
    join = JaccardJoin.of(
        with_conflicting_columns(documents(strained, rows)), width, percent
    )
    assert_rows_equal(join.components(), expected_components(sets, percent))

    representatives = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    distinct_sets = {
        doc_id: doc_shingles for doc_shingles, doc_id in representatives.items()
    }
    assert_rows_equal(join.links(), brute_force_similar_pairs(distinct_sets, percent))


def test_near_duplicate_components_match_brute_force(spark, small_data):
    texts = read_corpus_texts(small_data)
    sets = {
        doc_id: frozenset(map(hash, shingle_set(text)))
        for doc_id, text in texts.items()
    }
    assert_rows_equal(
        queries.near_duplicate_components(spark, small_data),
        expected_components(sets, 75),
    )


def test_suffix_filter_gives_lower_bound_on_hamming_distance():
    rng = np.random.default_rng(0)
    for _ in range(500):
        left, right = (
            np.unique(rng.integers(80, size=rng.integers(1, 90))) for _ in "lr"
        )
        bound = hamming_lower_bound(left, right)
        assert abs(len(left) - len(right)) <= bound <= len(np.setxor1d(left, right))
    assert hamming_lower_bound(np.arange(100), np.arange(50, 150)) > 80
