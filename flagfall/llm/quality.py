"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

Each document has two feature views. *Content* represents its text as hashed character trigrams.
*Metadata* covers the page's source, language, size and layout. Over several rounds, each view's
classifier passes its high-confidence predictions to the other as pseudo-labels. Both classifiers
are calibrated on held-out labels and then combined.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import from_byte_buffer, to_byte_buffer, iter_text_slices
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.expressions import let
from flagfall.llm.learning import (
    Linear,
    compute_class_weights,
    logistic_loss,
    stratified_sample,
    sigmoid,
)
from flagfall.workspace import materialize

FEATURE_VIEWS = ("content", "metadata")

_TRIGRAM_BITS = 9
_CATEGORY_HASH_BUCKETS = 64
_CALIBRATION_SPLIT_MODULUS = 3
_PSEUDO_LABEL_COST = 0.3
_COST_BY_VIEW = {"content": 0.01, "metadata": 0.3}


def extract_features(
    docs: DataFrame, categorical_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize each row's ``doc_id`` and both feature views, so texts are read only once.

    ``categorical_cols`` lists the page metadata columns, where null is a separate category. Null
    text is treated as empty. All rows are kept, including duplicates and rows with a null id.
    """
    buckets = [
        F.pmod(F.hash(F.lit(name), name), F.lit(_CATEGORY_HASH_BUCKETS))
        for name in categorical_cols
    ]
    multi_hot = let(
        F.array(*buckets).cast("array<int>"),
        lambda active_buckets: F.transform(
            F.sequence(F.lit(0), F.lit(_CATEGORY_HASH_BUCKETS - 1)),
            lambda bucket: F.array_contains(active_buckets, bucket).cast("float"),
        ),
    )
    metadata = F.concat(let(sanitize_text(), _layout_features), multi_hot)
    content = F.arrow_udf(_trigram_features, "binary")(sanitize_text())
    return materialize(
        docs.select("doc_id", content.alias("content"), metadata.alias("metadata"))
    )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated log-odds model per view, and the ``combination`` model stacked on them.

    ``taught`` counts the pseudo-labels that each view supplied to the other.
    """

    views: dict[str, Linear]
    combination: Linear | None
    taught: dict[str, int]

    @classmethod
    def co_train(
        cls,
        features: DataFrame,
        labels: DataFrame,
        *,
        labels_per_class: int = 4000,
        exchanges: int = 3,
        lessons_per_class: int = 500,
        confidence: float = 0.9,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the output of :func:`extract_features` and ``get_binary_labels``.

        Training uses a seeded sample of at most ``labels_per_class`` rows per class. In each of up
        to ``exchanges`` rounds, both views score all unlabelled documents. Each view then passes
        the other up to ``lessons_per_class`` pseudo-labels per class that meet the ``confidence``
        threshold. If either class has fewer than three labels, training is skipped and every score
        is 0.5.
        """
        matched_labels = labels.join(features, "doc_id", "left_semi")
        sample = _collect_examples(
            features,
            stratified_sample(matched_labels, ["label"], labels_per_class, seed),
        )
        if (
            np.bincount(sample["label"].to_numpy(), minlength=2).min()
            < _CALIBRATION_SPLIT_MODULUS
        ):
            return cls({}, None, dict.fromkeys(FEATURE_VIEWS, 0))
        is_calibration = sample["place"].to_numpy() % _CALIBRATION_SPLIT_MODULUS == 0
        train_set = sample.filter(~is_calibration)
        calibration_set = sample.filter(is_calibration)

        pseudo_labels: dict[str, list[pa.Table]] = {view: [] for view in FEATURE_VIEWS}
        model = cls._fit(train_set, pseudo_labels, calibration_set)
        used_ids = labels.select("doc_id")
        for iteration in range(1, exchanges + 1):
            candidates = _propose_pseudo_labels(model.score(features), confidence).join(
                used_ids, "doc_id", "left_anti"
            )
            selected = stratified_sample(
                materialize(candidates),
                ["pupil", "label"],
                lessons_per_class,
                seed + iteration,
            )
            examples = _collect_examples(features, selected)
            if not len(examples):
                break
            for view in FEATURE_VIEWS:
                pseudo_labels[view].append(
                    examples.filter(pc.equal(examples["pupil"], view))
                )
            model = cls._fit(train_set, pseudo_labels, calibration_set)
            used_ids = used_ids.union(selected.select("doc_id"))
        return model

    def score(self, features: DataFrame) -> DataFrame:
        """Return the probability of good quality for each ``doc_id``, per view and combined."""
        score_cols = [*(f"{view}_score" for view in FEATURE_VIEWS), "score"]
        if self.combination is None:
            return features.select(
                "doc_id", *(F.lit(0.5).alias(name) for name in score_cols)
            )
        views, combination = self.views, self.combination

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                logits = _predict_logits(views, pa.table(batch))
                scores = sigmoid([*logits.T, combination(logits)])
                yield pa.record_batch(
                    [batch["doc_id"], *scores], ["doc_id", *score_cols]
                )

        schema = ", ".join(["doc_id long", *(f"{name} double" for name in score_cols)])
        return features.select(F.col("doc_id").cast("long"), *FEATURE_VIEWS).mapInArrow(
            score, schema
        )

    @classmethod
    def _fit(
        cls,
        train_set: pa.Table,
        pseudo_labels: dict[str, list[pa.Table]],
        calibration_set: pa.Table,
    ) -> "QualityModel":
        labels = calibration_set["label"].to_numpy()
        weights = compute_class_weights(
            labels, calibration_set["stratum_rows"].to_numpy()
        )
        views = {}
        for view in FEATURE_VIEWS:
            raw_model = _fit_view(view, train_set, pseudo_labels[view])
            platt = Linear.fit(
                raw_model(_to_feature_matrix(calibration_set, view))[:, None],
                labels,
                weights,
                logistic_loss,
            )
            slope = platt.weights[0]
            views[view] = Linear(
                slope * raw_model.weights, slope * raw_model.bias + platt.bias
            )
        combination = Linear.fit(
            _predict_logits(views, calibration_set), labels, weights, logistic_loss
        )
        pseudo_label_counts = {
            source: sum(map(len, pseudo_labels[target]))
            for source, target in zip(FEATURE_VIEWS, reversed(FEATURE_VIEWS))
        }
        return cls(views, combination, pseudo_label_counts)


def _layout_features(text: Column) -> Column:
    """Compute text length, line statistics and ratios of non-lowercase character classes."""

    def build_features(lines: Column, non_lowercase: Column) -> Column:
        num_chars = F.length(text) + 1
        sizes = [
            num_chars,
            F.size(lines),
            F.array_max(F.transform(lines, F.length)) + 1,
        ]
        counts = [
            F.length(non_lowercase),
            *(
                F.regexp_count(non_lowercase, F.lit(pattern))
                for pattern in (r"\p{Lu}", r"\p{N}", "[.,]", "[!?]")
            ),
            F.regexp_count(non_lowercase, F.lit(r"[^\p{L}\p{N}.,!?]")),
            num_chars - F.length(F.replace(text, F.lit(" "))),
        ]
        return F.array(
            *map(F.log, sizes),
            *(F.sqrt(count / num_chars) for count in counts),
            F.size(F.array_distinct(lines)) / F.size(lines),
            F.length(F.array_join(F.array_distinct(lines), "\n")) / num_chars,
        ).cast("array<float>")

    non_lowercase = F.regexp_replace(text, r"[\p{Ll}\s]+", "")
    return let(
        F.split(text, "\n"),
        lambda lines: let(non_lowercase, lambda chars: build_features(lines, chars)),
    )


def _trigram_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hash each text's byte trigrams and encode each bucket's sqrt relative frequency as a byte."""
    num_buckets = 2**_TRIGRAM_BITS
    for texts in batches:
        for text_slice in iter_text_slices(texts):
            data, offsets = to_byte_buffer(texts[text_slice])
            data_u32 = data.astype(np.uint32)
            trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
            hashes = trigrams * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS)
            features = np.zeros((len(offsets) - 1, num_buckets), np.uint8)
            for row in np.flatnonzero(np.diff(offsets) > 2):
                row_hashes = hashes[offsets[row] : offsets[row + 1] - 2]
                features[row] = np.rint(
                    255
                    * np.sqrt(
                        np.bincount(row_hashes, minlength=num_buckets) / len(row_hashes)
                    )
                )
            yield from_byte_buffer(
                features.ravel(), np.arange(len(offsets)) * num_buckets, pa.binary()
            )


def _propose_pseudo_labels(scores: DataFrame, confidence: float) -> DataFrame:
    """Return each view's high-confidence ``label``, with the receiving view in ``pupil``."""

    def build_candidate(source_view: str, target_view: str) -> Column:
        score = F.col(f"{source_view}_score")
        label = F.when(score >= confidence, 1).when(score <= 1 - confidence, 0)
        return F.struct(F.lit(target_view).alias("pupil"), label.alias("label"))

    return scores.select(
        "doc_id",
        F.inline(
            F.array(*map(build_candidate, FEATURE_VIEWS, reversed(FEATURE_VIEWS)))
        ),
    ).dropna()


def _collect_examples(features: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect a bounded sample and its feature views to the driver in a deterministic order."""
    grouped = features.join(F.broadcast(sample), "doc_id").groupBy(*sample.columns)
    examples = grouped.agg(F.min(F.struct(*FEATURE_VIEWS)).alias("views")).select(
        *sample.columns, "views.*"
    )
    return examples.toArrow().sort_by("doc_id")


def _to_feature_matrix(rows: pa.Table, view: str) -> np.ndarray:
    values = rows[view].combine_chunks()
    flat = (
        to_byte_buffer(values)[0] if view == "content" else values.flatten().to_numpy()
    )
    return flat.reshape(len(rows), -1).astype(np.float32)


def _predict_logits(views: dict[str, Linear], rows: pa.Table) -> np.ndarray:
    return np.column_stack(
        [views[view](_to_feature_matrix(rows, view)) for view in FEATURE_VIEWS]
    )


def _fit_view(view: str, train_set: pa.Table, pseudo_labels: list[pa.Table]) -> Linear:
    """Fit a logistic regression on standardised features, down-weighting pseudo-labels."""
    rows = pa.concat_tables(
        [table.select([view, "label"]) for table in (train_set, *pseudo_labels)],
        promote_options="default",
    )
    features = _to_feature_matrix(rows, view)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    features -= mean
    features /= std
    costs = _COST_BY_VIEW[view] * np.where(
        np.arange(len(rows)) < len(train_set), 1, _PSEUDO_LABEL_COST
    )
    model = Linear.fit(features, rows["label"].to_numpy(), costs, logistic_loss)
    return Linear(model.weights / std, model.bias - float(model.weights @ (mean / std)))
