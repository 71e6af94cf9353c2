"""Tests for the string kernel and the toxicity model. The toxic sentences are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.corpus import Corpus
from flagfall.llm.learning import get_binary_labels, held_out, stratified_sample
from flagfall.llm.string_kernel import DECAY, MAX_SPAN, Subsequences
from flagfall.llm.toxicity import THRESHOLD, ToxicityModel
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["idiot", "moron", "stupid", "worthless"]


def reference_kernel(left, right):
    def vectorize(word):
        padded, weights = f" {word} ", Counter()
        for length in range(3, MAX_SPAN + 1):
            for indices in combinations(range(len(padded)), length):
                if (span := indices[-1] - indices[0] + 1) <= MAX_SPAN:
                    weights["".join(padded[i] for i in indices)] += DECAY ** (
                        span - length
                    )
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    right_vector = vectorize(right)
    return sum(weight * right_vector[key] for key, weight in vectorize(left).items())


@pytest.fixture(scope="module")
def sentences(spark):
    rng = Random(0)
    insults = [rng.choice(INSULTS) if n % 4 == 0 else "" for n in range(400)]
    texts = [
        f"{random_text(rng, 6)} {insult} {random_text(rng, 6)}" for insult in insults
    ]
    labels = table(
        "labels", [(n, None, int(bool(insult))) for n, insult in enumerate(insults)]
    )
    return documents(spark, enumerate(texts)), spark.createDataFrame(labels)


@pytest.fixture(scope="module")
def model(sentences):
    docs_df, labels_df = sentences
    return queries.train_toxicity(with_conflicting_columns(docs_df), labels_df)


def test_kernel_matches_brute_force_reference():
    words = [
        "idiot",
        "idioot",
        "ixdxixoxt",
        "a",
        "aaaaaaa",
        "banana",
        "éléphant",
        "日本語",
    ]
    vectors = Subsequences.of(words)
    expected = [[reference_kernel(left, right) for right in words] for left in words]
    assert vectors.kernel(vectors) == pytest.approx(np.array(expected), abs=1e-5)


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    rng = Random(1)
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "idioot",
        "stuxpid",
        "wortthlesss",
        "wrthless",
    ]
    texts = [
        f"{random_text(rng, 6)} {word} {random_text(rng, 6)}"
        for word in [*obfuscated, *[""] * 100]
    ]
    scored_df = model.score(documents(spark, enumerate(texts)))
    toxic_df = scored_df.where(F.col("score") >= THRESHOLD).select("doc_id")
    assert_rows_equal(toxic_df, [(n,) for n in range(len(obfuscated))])


def test_detects_insults_at_end_of_long_text(spark, model):
    clean_text = random_text(Random(2), 30_000)
    filtered_df = model.drop_toxic(
        documents(spark, enumerate([clean_text, f"{clean_text} stupid idiot"]))
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(0,)])


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    scores = model.score(docs_df).select("text", "score").collect()
    assert all(0 <= score < THRESHOLD for _, score in scores)
    assert {score for text, score in scores if not (text or "").strip()} == {0}
    assert_rows_equal(model.drop_toxic(docs_df), docs_df)


def test_held_out_labels_do_not_leak_into_training(sentences, model):
    docs_df, labels_df = sentences
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    retrained_model = queries.train_toxicity(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    )
    assert np.array_equal(retrained_model.machine.weights, model.machine.weights)


@pytest.mark.parametrize(
    "labels", [[(1, 0, 0), (2, 0, None)], [(0, 0, 1), (1, 0, 0), (9, 0, 1)]]
)
def test_uninformative_labels_produce_zero_scores(spark, labels):
    docs_df = documents(spark, enumerate([None, "", "idiot"]))
    labels_df = get_binary_labels(
        spark.createDataFrame(table("labels", labels)), "toxic"
    )
    assert_rows_equal(
        ToxicityModel.train(docs_df, labels_df).score(docs_df).select("score"),
        [(0.0,)] * 3,
    )


def test_stratified_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "int(id < 40) AS label")
    sample_df = stratified_sample(df, ["label"], 100, seed=0)
    assert_rows_equal(
        sample_df.groupBy("label", "stratum_rows").count(),
        [(0, 2960, 100), (1, 40, 40)],
    )
    assert_rows_equal(
        stratified_sample(df.repartition(5), ["label"], 100, seed=0), sample_df
    )


def test_held_out_precision_and_recall(spark, large_data):
    scores_df = queries.toxicity_scores(spark, large_data).where("held_out")
    labeled_df = scores_df.join(Corpus(spark, large_data).labels(), "doc_id")
    confusion = Counter(labeled_df.select("toxic", "predicted").collect())
    assert confusion[1, 1] > 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
