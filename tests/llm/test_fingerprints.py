"""Tests for Merkle tree fingerprints: root hashes, similarity and paragraph-level diffs."""

import hashlib
import re
from random import Random

from pyspark.sql import functions as F

from flagfall.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    diff_paragraphs,
    build_merkle_tree,
)
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_root_hash(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in re.findall(r"[^\n]*\n(?:\r?\n)*|[^\n]+", text or ""):
        leaf_hash = hash_node("paragraph", paragraph)
        sections[-1] += leaf_hash
        if paragraph.count("\n") > 1 or leaf_hash.startswith("0"):
            sections.append("")
    return hash_node(
        "document", "".join(hash_node("section", s) for s in sections if s)
    )


def test_merkle_trees_match_reference_and_cover_full_text(spark):
    similar_texts = [
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "b\na",
        "ab",
        "\na\nb",
        "a\r\n\r\nb",
        "x\n" * 20_000,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*similar_texts, random_text(Random(0), 5000)], 100),
    ]
    trees = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    actual = [
        (
            doc_id,
            tree.root,
            sum(p.chars for section in tree.sections for p in section.paragraphs),
        )
        for doc_id, tree in trees
    ]
    assert_rows_equal(
        actual,
        [(doc_id, reference_root_hash(text), len(text or "")) for doc_id, text in rows],
    )
    assert len({root for _, root, _ in actual}) == len({text or "" for _, text in rows})


def test_tree_similarity_is_fraction_of_shared_text(spark):
    cases = [
        (None, "", 1.0),
        ("same\n", "same\n", 1.0),
        ("", "text", 0.0),
        ("aaa\nb\n", "aaa\nccc\n", 0.4),
        ("One. Two.", "One. Seven.", 1 / 3),
        ("a\nb\n", "b\na\na\n", 1.0),
    ]
    pairs_df = spark.createDataFrame(cases, "one string, other string, expected double")
    trees_df = pairs_df.withColumns(
        {name: build_merkle_tree(name) for name in ("one", "other")}
    )
    result_df = trees_df.select(
        "expected", tree_similarity(F.col("one"), F.col("other"))
    )
    assert_rows_equal(result_df, [(expected, expected) for *_, expected in cases])


def test_diff_locates_edits_in_both_versions(spark):
    lines = [f"línea {number}\n" for number in range(300)]
    edited = ["new\n", *lines[:100], "changed\n", *lines[101:250], *lines[251:]]
    before = {1: "".join(lines), 2: "same", 3: "deleted\n\nwhole", 5: None}
    after = {1: "".join(edited), 2: "same", 4: "created", 5: ""}
    old_trees_df = fingerprint_documents(
        documents(spark, [*before.items(), (1, before[1]), (None, "x")])
    )
    edits = diff_paragraphs(
        old_trees_df, fingerprint_documents(documents(spark, after.items()))
    ).collect()
    versions = {"removed": before, "added": after}
    assert_rows_equal(
        [
            (e.doc_id, e.change, versions[e.change][e.doc_id][e.start : e.end])
            for e in edits
        ],
        [
            (1, "added", "new\n"),
            (1, "added", "changed\n"),
            (1, "removed", lines[100]),
            (1, "removed", lines[250]),
            (3, "removed", "deleted\n\n"),
            (3, "removed", "whole"),
            (4, "added", "created"),
        ],
    )


def test_diff_of_empty_input_is_empty(spark):
    trees_df = fingerprint_documents(documents(spark, []))
    assert diff_paragraphs(trees_df, trees_df).collect() == []
