"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

The model is trained on labeled sentences as a multiple-instance SVM (Andrews, Tsochantaridis and
Hofmann, 2002): a sentence's margin is that of its most offensive word, its *witness*. The kernel
matches insults even when characters are inserted or deleted. A text's score is derived from the
margins of all its words, so an insult counts regardless of its position.

Labeled texts may be single sentences or whole documents. Every sentence of a clean text is treated
as clean. In a toxic text, the highest-scoring sentence is treated as toxic, along with any other
sentence that the SVM classifies as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.batches import (
    Words,
    lengths_to_offsets,
    get_or_compute,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    iter_text_slices,
)
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.learning import (
    Linear,
    compute_class_weights,
    logistic_loss,
    stratified_sample,
    sigmoid,
)
from flagfall.llm.string_kernel import KernelMachine, Subsequences

THRESHOLD = 0.3

_MAX_WORD_LENGTH = 32
_SENTENCE_END_PATTERN = r"[.!?]\s+|\n"
_NUM_FOLDS = 3
_TRAINING_PASSES = 3
_CLEAN_WORDS_PER_PASS = 1500
_COST = 10.0
_OBFUSCATION_COST = 0.5
_DOUBTFUL_MARGINS = (-0.5, 0.0)
_CLEAR_MARGIN = 0.5
_PADDING_TEXTS, _PADDED_COST = 16, 0.1
# Assumed likelihood ratio of an insult occurring in a toxic text versus a clean one.
_INSULT_ODDS = 30
_SHINGLE_WORDS, _MIN_HASHES = 5, 3


def normalized(text: Column) -> Column:
    """Normalize to lowercase alphanumeric words, deobfuscating ``i.d.i.o.t`` and ``i d i o t``.

    Overlong words are split so that memory usage does not depend on the longest one.
    """
    cleaned = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", "")
    collapsed = F.regexp_replace(cleaned, r" (?<=(?<!\S)\S )(?=\S(?!\S))", "")
    return F.regexp_replace(collapsed, rf"(?:\G|\s)\S{{{_MAX_WORD_LENGTH}}}", "$0 ")


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and a ``calibration`` model that maps its margins to a score."""

    machine: KernelMachine | None
    calibration: Linear | None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        texts_per_class: int = 3000,
        bytes_per_class: int = 6 << 20,
        landmarks: int = 512,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the texts in ``docs`` that have a ``label``, as returned by ``get_binary_labels``.

        Training uses a seeded, stratified sample of full texts, capped by both ``texts_per_class``
        and ``bytes_per_class``. Identical texts are deduplicated. If no word distinguishes toxic
        texts from clean ones, the returned model scores every text as 0.
        """
        matched_labels_df = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels_df = stratified_sample(
            matched_labels_df, ["label"], texts_per_class, seed
        )
        text_bytes = F.octet_length(sanitize_text())
        sentences = F.transform(
            F.split(sanitize_text(), _SENTENCE_END_PATTERN), normalized
        )
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("label", "stratum_rows", "text")
            .agg(F.min("place").alias("place"))
            .where(text_bytes <= bytes_per_class)
            .withColumn(
                "bytes",
                F.sum(text_bytes).over(Window.partitionBy("label").orderBy("place")),
            )
            .where(F.col("bytes") <= bytes_per_class)
            .select("label", "place", "stratum_rows", sentences.alias("sentences"))
            .toArrow()
            .sort_by([("label", "ascending"), ("place", "ascending")])
        )
        return (
            _TrainingSample(sample, landmarks, seed).model()
            if len(sample)
            else cls(None, None)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the full ``text`` is toxic.

        Null texts and texts without words score 0. All rows are preserved, including duplicates and
        rows without an id, and an existing ``score`` column is overwritten.
        """
        return docs.withColumn("score", self._score_of(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with the schema unchanged."""
        return docs.where(self._score_of(docs) < threshold)

    def _score_of(self, docs: DataFrame) -> Column:
        if self.machine is None:
            return F.lit(0.0)
        # Python workers reuse their copy of a broadcast across tasks, so the dict is a per-worker cache.
        worker_state = docs.sparkSession.sparkContext.broadcast(
            (self.machine.weights, {})
        )
        bias = self.machine.bias
        calibration = self.calibration

        @F.arrow_udf("double")
        def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights, cache = worker_state.value

            def compute_margins(words: list[str]) -> list[float]:
                return (
                    KernelMachine(weights, bias)
                    .margins(Subsequences.of(words))
                    .tolist()
                )

            for texts in batches:
                for text_slice in iter_text_slices(texts):
                    words = Words.split(texts[text_slice])
                    margins = np.array(
                        get_or_compute(cache, words.distinct, compute_margins),
                        np.float32,
                    )
                    scores = sigmoid(
                        calibration(
                            _calibration_features(
                                _count_words_by_margin(words, margins)
                            )
                        )
                    )
                    yield pa.array(np.where(np.diff(words.bounds) > 0, scores, 0.0))

        return toxicity_udf(normalized(sanitize_text()))


def _count_words_by_margin(texts: Words, margins: np.ndarray) -> np.ndarray:
    """Count each text's total words, words above each borderline margin, and high-confidence insults.

    Borderline counts are distinct, so repeating a word that only resembles an insult cannot inflate them.
    """
    counts, lengths = [], np.diff(texts.bounds)
    for threshold in _DOUBTFUL_MARGINS:
        positions = np.flatnonzero((margins > threshold)[texts.codes])
        text_indices = np.searchsorted(texts.bounds, positions, side="right") - 1
        distinct_pairs = np.unique(text_indices << 32 | texts.codes[positions])
        counts.append(np.bincount(distinct_pairs >> 32, minlength=len(lengths)))
    return np.column_stack([lengths, *counts, texts.totals(margins > _CLEAR_MARGIN)])


def _calibration_features(word_counts: np.ndarray) -> np.ndarray:
    """Build calibration features per margin threshold: count capped at 2, log count and log density."""
    total_words = np.maximum(word_counts[:, :1], 1)
    flagged_counts = word_counts[:, 1:]
    return np.hstack(
        [
            np.minimum(flagged_counts, 2),
            np.log1p(flagged_counts),
            np.log1p(100 * flagged_counts / total_words),
        ]
    )


class _TrainingSample:
    """In-memory labeled texts, stored as sentences of dictionary-encoded words."""

    def __init__(self, sample: pa.Table, landmarks: int, seed: int) -> None:
        self._landmarks = landmarks
        self._random = np.random.default_rng(seed)
        self._labels = sample["label"].to_numpy()
        self._weights = compute_class_weights(
            self._labels, sample["stratum_rows"].to_numpy()
        )
        sentences = Words.split(pc.list_flatten(sample["sentences"]).combine_chunks())
        sentence_offsets = lengths_to_offsets(
            pc.list_value_length(sample["sentences"]).to_numpy()
        )
        self._texts = Words(
            sentences.distinct, sentences.codes, sentences.bounds[sentence_offsets]
        )
        self._originals = _originals(self._texts, self._labels)
        self._sentence_of = offsets_to_segment_ids(sentences.bounds).astype(np.int32)
        self._text_of = offsets_to_segment_ids(self._texts.bounds).astype(np.int32)
        self._words_of = list(
            map(np.unique, np.split(sentences.codes, self._texts.bounds[1:-1]))
        )
        self._words = len(sentences.distinct)
        self._spelled = sentences.distinct.to_numpy(zero_copy_only=False)
        pa.default_memory_pool().release_unused()
        self._vectors = Subsequences.of(self._spelled.tolist() or ["-"], np.float16)

    def model(self) -> ToxicityModel:
        """Train the SVM and calibrate it on out-of-fold predictions."""
        if (svm := self._machine(self._originals)) is None:
            return ToxicityModel(None, None)
        word_counts = _count_words_by_margin(self._texts, svm.margins(self._vectors))
        for fold in range(_NUM_FOLDS):
            holdout_mask = np.arange(len(self._labels)) % _NUM_FOLDS == fold
            if fold_svm := self._machine(self._originals & ~holdout_mask):
                word_counts[holdout_mask] = _count_words_by_margin(
                    self._texts, fold_svm.margins(self._vectors)
                )[holdout_mask]
        return ToxicityModel(svm, self._calibration(word_counts))

    def _calibration(self, word_counts: np.ndarray) -> Linear:
        """Fit the calibration model, adding copies padded with clean text so padding cannot hide insults."""
        padding = self._random.choice(
            word_counts[self._labels == 0], (len(word_counts), _PADDING_TEXTS)
        )
        features = _calibration_features(
            np.vstack([word_counts, word_counts + padding.sum(axis=1)])
        )
        sample_weights = np.append(self._weights, _PADDED_COST * self._weights)
        return Linear.fit(
            features, np.tile(self._labels, 2), sample_weights, logistic_loss
        )

    def _machine(self, train_mask: np.ndarray) -> KernelMachine | None:
        """Train the SVM by alternating fitting with witness selection and hard negative mining."""
        toxic_mask = train_mask & (self._labels == 1)
        clean_mask = train_mask & (self._labels == 0)
        toxic_doc_freq = self._texts_with_word(toxic_mask)
        clean_doc_freq = self._texts_with_word(clean_mask)
        log_odds = _toxic_log_odds(toxic_doc_freq, clean_doc_freq)
        # Correct for multiple comparisons: such odds are unlikely by chance at this vocabulary size.
        is_significant = log_odds > np.log(self._words + 1)
        witnesses = self._witnesses(toxic_mask, log_odds, log_odds > 0, is_significant)
        negative_candidates = np.flatnonzero((clean_doc_freq > 0) & (log_odds <= 0))
        if not len(witnesses) or not len(negative_candidates):
            return None

        hard_negatives = self._random.permutation(negative_candidates)[
            :_CLEAN_WORDS_PER_PASS
        ]
        negatives = hard_negatives
        for _ in range(_TRAINING_PASSES):
            svm = self._fit(
                witnesses, negatives, clean_doc_freq[negatives], hard_negatives
            )
            margins = svm.margins(self._vectors)
            hard_negatives = negative_candidates[
                np.argsort(-margins[negative_candidates])[:_CLEAN_WORDS_PER_PASS]
            ]
            negatives = np.union1d(negatives, hard_negatives)
            witnesses = self._witnesses(
                toxic_mask, margins, log_odds > 0, is_significant | (margins > 0)
            )
        return svm

    def _fit(
        self,
        witnesses: np.ndarray,
        negatives: np.ndarray,
        negative_doc_freq: np.ndarray,
        hard_negatives: np.ndarray,
    ) -> KernelMachine:
        """Fit an SVM using the most frequent witnesses and the hard negatives as landmarks.

        Those witnesses are augmented by inserting a noise character at each position, so the SVM
        learns to rely on subsequences that are robust to this obfuscation.
        """
        positives, sentence_counts = np.unique(witnesses, return_counts=True)
        top_indices = np.argsort(-sentence_counts, kind="stable")[
            : self._landmarks // 2
        ]
        positive_weights = dict(zip(self._spelled[positives], np.sqrt(sentence_counts)))
        for word in self._spelled[
            positives[top_indices[sentence_counts[top_indices] > 1]]
        ]:
            variant_weight = _OBFUSCATION_COST * positive_weights[word] / len(word)
            positive_weights |= {
                f"{word[:i]}*{word[i:]}": variant_weight for i in range(1, len(word))
            }
        return KernelMachine.fit(
            Subsequences.of([*positive_weights, *self._spelled[negatives]]),
            np.arange(len(positive_weights) + len(negatives)) < len(positive_weights),
            _COST
            * np.append(list(positive_weights.values()), np.sqrt(negative_doc_freq)),
            Subsequences.of(
                self._spelled[
                    np.append(positives[top_indices], hard_negatives)[: self._landmarks]
                ]
            ),
        )

    def _texts_with_word(self, text_mask: np.ndarray) -> np.ndarray:
        doc_freq = np.zeros(self._words, np.int64)
        for text_index in np.flatnonzero(text_mask):
            doc_freq[self._words_of[text_index]] += 1
        return doc_freq

    def _witnesses(
        self,
        text_mask: np.ndarray,
        word_scores: np.ndarray,
        is_eligible: np.ndarray,
        is_confident: np.ndarray,
    ) -> np.ndarray:
        """Select each sentence's top-scoring word if it is the highest in its text or confidently toxic."""
        positions = np.flatnonzero(
            text_mask[self._text_of] & is_eligible[self._texts.codes]
        )
        positions = positions[
            np.argsort(-word_scores[self._texts.codes[positions]], kind="stable")
        ]
        positions = positions[
            np.sort(np.unique(self._sentence_of[positions], return_index=True)[1])
        ]
        word_ids = self._texts.codes[positions]
        is_toxic = is_confident[word_ids]
        is_toxic[np.unique(self._text_of[positions], return_index=True)[1]] = True
        return word_ids[is_toxic]


def _toxic_log_odds(
    toxic_doc_freq: np.ndarray, clean_doc_freq: np.ndarray
) -> np.ndarray:
    """Return the log-odds that each word is associated with toxic texts rather than label-independent."""
    base_rate = (toxic_doc_freq.sum() + 1) / (
        toxic_doc_freq.sum() + clean_doc_freq.sum() + 2
    )
    insult_rate = _INSULT_ODDS * base_rate / (_INSULT_ODDS * base_rate + 1 - base_rate)
    return toxic_doc_freq * np.log(insult_rate / base_rate) + clean_doc_freq * np.log(
        (1 - insult_rate) / (1 - base_rate)
    )


def _originals(texts: Words, labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting one text per near-duplicate group, using a few MinHashes of their shingles.

    Without deduplication, every rare word in a heavily duplicated toxic text would look like an insult.
    """
    is_original = np.ones(len(labels), bool)
    lengths = np.diff(texts.bounds)
    eligible_indices = np.flatnonzero(lengths >= _SHINGLE_WORDS)
    shingle_counts = lengths[eligible_indices] - _SHINGLE_WORDS + 1
    starts = concat_ranges(texts.bounds[eligible_indices], shingle_counts)
    hashes = np.repeat(labels[eligible_indices], shingle_counts).astype(np.uint64)
    for offset in range(_SHINGLE_WORDS):
        hashes = mix64(hashes) ^ texts.codes[starts + offset].astype(np.uint64)
    for _ in range(_MIN_HASHES):
        hashes = mix64(hashes)
        min_hashes = np.minimum.reduceat(
            hashes, lengths_to_offsets(shingle_counts)[:-1]
        )
        is_original[
            np.delete(eligible_indices, np.unique(min_hashes, return_index=True)[1])
        ] = False
    return is_original
