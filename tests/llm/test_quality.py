"""Tests for co-training with few labels. The low-quality texts are deliberately corrupted."""

from random import Random

import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.corpus import Corpus
from flagfall.llm.learning import get_binary_labels
from flagfall.llm.quality import QualityModel, extract_features
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)

GENERATED_DOC_IDS = range(100, 700)


def quality_label(doc_id):
    return int(doc_id % 3 > 0)


@pytest.fixture(scope="module")
def described(spark):
    rng, rows = Random(0), edge_case_rows()
    for doc_id in GENERATED_DOC_IDS:
        text = random_text(rng, rng.randint(30, 200))
        corrupted_text = text.replace(" ", rng.choice([" | ", "### ", "!! "]))
        rows.append(
            (
                doc_id,
                text if quality_label(doc_id) else corrupted_text,
                "en",
                rng.choice("abc"),
            )
        )
    return extract_features(with_conflicting_columns(documents(spark, rows)))


def make_labels(spark, doc_ids):
    labels_table = table(
        "labels", [(doc_id, quality_label(doc_id)) for doc_id in doc_ids]
    )
    return get_binary_labels(spark.createDataFrame(labels_table), "quality")


def test_co_training_exchanges_pseudo_labels_and_scores_all_rows(spark, described):
    model = QualityModel.co_train(
        described,
        make_labels(spark, GENERATED_DOC_IDS[:60]),
        exchanges=2,
        lessons_per_class=40,
    )
    assert all(
        80 < num_pseudo_labels <= 160 for num_pseudo_labels in model.taught.values()
    )
    scores = model.score(described).collect()
    assert len(scores) == len(edge_case_rows()) + len(GENERATED_DOC_IDS)
    assert all(0 <= score <= 1 for row in scores for score in row[1:])
    for name in ("content_score", "metadata_score", "score"):
        correct = [
            round(r[name]) == quality_label(r.doc_id)
            for r in scores
            if r.doc_id in GENERATED_DOC_IDS
        ]
        assert sum(correct) > 0.98 * len(GENERATED_DOC_IDS)


def test_insufficient_labels_yield_neutral_scores(spark, described):
    model = QualityModel.co_train(described, make_labels(spark, GENERATED_DOC_IDS[:5]))
    assert_rows_equal(
        model.score(described).drop("doc_id").distinct(), [(0.5, 0.5, 0.5)]
    )


def test_held_out_accuracy_and_calibration(spark, large_data):
    scores_df = queries.quality_scores(spark, large_data).where("held_out")
    labeled_df = scores_df.join(Corpus(spark, large_data).labels(), "doc_id")
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracy, bias = labeled_df.agg(
        F.avg(is_correct), F.avg(F.col("score") - F.col("quality"))
    ).first()
    assert accuracy > 0.95 and abs(bias) < 0.02
