"""Tests that each stage processes the previous stage's output. Insults and addresses are synthetic."""

import subprocess
import sys
from collections import Counter
from random import Random

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from flagfall.catalog import discover_queries
from flagfall.llm import jaccard_join, mixing, pivot_search, shingles, warc
from flagfall.llm.corpus import Corpus
from flagfall.workspace import materialize
from tests.llm.support import (
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

TOXIC = range(100, 300, 5)
EXACT_COPY = 300
NEAR_COPY = 301
PRIVATE = 302


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = Random(0)
    texts = {
        n: random_text(rng, 80) + " you idiot" * (n in TOXIC) for n in range(100, 300)
    }
    texts[EXACT_COPY], texts[NEAR_COPY] = texts[101], f"{texts[102]} and more"
    texts[PRIVATE] = "write to ann@mail.example today"
    rows = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()]
    labels = [(n, None, int(n in TOXIC)) for n in range(100, 250)]
    path = tmp_path_factory.mktemp("corpus")
    return write_corpus(path, documents=[*edge_case_rows(), *rows], labels=labels)


def test_each_stage_produces_expected_output(spark, folder):
    docs_df = with_conflicting_columns(Corpus(spark, folder).documents())
    columns = docs_df.columns
    outputs = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs[name] = docs_df.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert ids["input"] - ids["toxicity"] == Counter(TOXIC)
    assert ids["toxicity"] - ids["near_duplicates"] == Counter(
        [EXACT_COPY, NEAR_COPY, 4, None]
    )
    unredacted = {row.doc_id: row.text for row in outputs["near_duplicates"]}
    redacted = [
        (r.text, r.n_chars)
        for r in outputs["personal_data"]
        if r.text != unredacted[r.doc_id]
    ]
    assert redacted == [("write to <EMAIL> today", 22)]
    assert ids["personal_data"] == ids["near_duplicates"]
    assert ids["mixing"].keys() < unredacted.keys() and max(ids["mixing"].values()) == 3
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
        == ids["mixing"]
    )


@pytest.mark.parametrize(
    "query", [*discover_queries(["flagfall.llm.queries"]).values(), corpus_pipeline.run]
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_task_functions_unpickle_without_library_installed(tmp_path):
    task_functions = [
        jaccard_join._join_tiles,
        mixing._sample_bucket,
        pivot_search._search_tile,
        shingles._profile_documents,
        warc._read_splits,
    ]
    script = "import pickle, sys; sys.modules['flagfall'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(task_functions), cwd=tmp_path, check=True
    )
