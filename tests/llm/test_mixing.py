"""Tests for source mixing: capped targets, min-cost flow allocation and document sampling."""

from collections import Counter
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.mixing import (
    Supply,
    compute_capped_targets,
    mix_sources,
    apply_mix,
    solve_min_cost_flow,
)
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)


def test_capped_source_excess_is_redistributed():
    sizes = {"small": 10, "medium": 100, "large": 890, "empty": 0, "unwanted": 50}
    weights = {"small": 3, "medium": 1, "large": 1, "empty": 5}
    expected = {"small": 30, "medium": 300, "large": 670, "empty": 0, "unwanted": 0}
    assert compute_capped_targets(sizes, weights, 1000) == expected


def test_solver_maximizes_flow_then_minimizes_cost():
    rng = Random(0)
    patterns = [("a",), ("a", "b"), ("b", "c")]
    for _ in range(25):
        quotas = {source: rng.randint(0, 7) for source in "abc"}
        sizes = dict.fromkeys(rng.sample(patterns, 3), rng.randint(1, 2))

        def score_flows(flows):
            allocated = Counter()
            for pattern, word_counts in flows.items():
                allocated.update(dict(zip(pattern, word_counts)))
            used = {pattern: sum(word_counts) for pattern, word_counts in flows.items()}
            is_feasible = allocated <= Counter(quotas) and all(
                used[p] <= 3 * sizes[p] for p in used
            )
            return (
                is_feasible,
                allocated.total(),
                -sum(used[p] ** 2 / sizes[p] for p in used),
            )

        all_flows = product(
            *(product(range(7), repeat=len(pattern)) for pattern in patterns)
        )
        candidates = (flows for flows in all_flows if max(map(sum, flows)) <= 6)
        best_score = max(
            score_flows(dict(zip(patterns, flows))) for flows in candidates
        )
        assert score_flows(solve_min_cost_flow(sizes, quotas, 3)) == best_score


def test_shared_documents_are_allocated_to_undersupplied_source(spark):
    rng = Random(1)
    memberships = [["a"], ["b", "a", "b"], ["b"], None]
    rows = [(n, memberships[n % 4], rng.randint(1, 99)) for n in range(1200)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, member_of array<string>, words long"
    )
    targets = {"a": 15_000, "b": 70_000}

    def run_mix(df, seed):
        supply = Supply.of(df, F.col("member_of"), F.col("words"))
        return sorted(mix_sources(supply, targets, seed=seed).collect())

    mixed = run_mix(docs_df, seed=0)
    sampled_words = Counter()
    for row in mixed:
        sampled_words.update(
            {source: n * row.size for source, n in zip(row.sources, row.draws)}
        )
    assert sampled_words == pytest.approx(targets, rel=0.002)
    assert {tuple(row.draws) for row in mixed if row.doc_id % 4 == 1} == {
        (0, 2),
        (0, 3),
    }
    assert {row.copies for row in mixed if row.doc_id % 4 == 3} == {0}
    assert run_mix(docs_df.repartition(5), seed=0) == mixed != run_mix(docs_df, seed=1)


def test_source_mix_meets_targets_within_tolerance(spark, small_data):
    docs_by_id = {
        r["doc_id"]: r
        for r in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    mixed = queries.source_mix(spark, small_data).collect()
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for row in mixed:
        source = docs_by_id[row.doc_id]["source"]
        assert (
            row.size == len(split_words(docs_by_id[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
        targets[source] = row.target
    assert len(mixed) == len(docs_by_id)
    assert all(
        row.source_size == sizes[docs_by_id[row.doc_id]["source"]] for row in mixed
    )
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    assert targets == compute_capped_targets(sizes, weights, sizes.total())
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_edge_case_documents_are_sampled_or_dropped(spark):
    rows = [
        (doc_id, text, None, "b" if doc_id == 10 else None)
        for doc_id, text in edge_case_rows()
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = apply_mix(docs_df, queries.mix_by_source(docs_df))
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(), [*((n, 3) for n in range(4, 10)), (10, 1)]
    )


def test_exceeding_max_patterns_raises_instead_of_collecting(spark):
    docs_df = documents(spark, [(n, "word", None, f"source {n}") for n in range(5)])
    with pytest.raises(ValueError, match="over 4"):
        Supply.of(docs_df, F.array("source"), F.lit(1), max_patterns=4)
