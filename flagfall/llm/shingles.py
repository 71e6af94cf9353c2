"""Convert documents to sets of word shingles, each sorted by ascending document frequency.

Shingles are identified by a 64-bit hash. To count them, (shingle, document) postings are
hash-partitioned by shingle and packed into one row per bucket for the shuffle. Only shingles that
occur more than once are retained, which is a small fraction in most corpora.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import (
    Words,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    mix64,
    iter_text_slices,
)
from flagfall.llm.corpus import deduplicate_by_id, sanitize_text
from flagfall.workspace import materialize, choose_num_partitions

_POSTINGS_PER_TASK = 1_500_000
_PRIME, _LEHMER = 2**31 - 1, 950_706_376

# To mitigate skew, a hot shingle's postings are partitioned by document and its frequency is
# estimated. Results are unaffected: any shingle ordering works as long as all documents share it.
_SAMPLING_MODULUS = 128
_HOT_SAMPLES = 6
_MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus, with identical sets deduplicated.

    ``members`` holds each ``doc_id``, its ``n_shingles`` and its ``representative``, the smallest id
    with an identical set. ``sets`` holds the representatives that meet the shared-shingle threshold:
    ``doc_id``, ``size``, and the sorted ``tokens`` of shingles that also occur in other documents.
    A token is a shingle's quantized frequency followed by its hash, so the rarest sorts first.
    """

    members: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, width: int, min_shared_percent: int) -> "ShingleSets":
        """Build shingle sets from the full texts, lowercasing A-Z and splitting on ASCII whitespace."""
        texts_df = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
        texts_df = texts_df.withColumn("text", sanitize_text())
        profiles_df = materialize(
            texts_df.mapInArrow(
                lambda batches: _profile_documents(batches, width),
                "doc_id long, size long, digest binary, sampled array<long>",
            )
        )
        distinct_sets_df = materialize(
            profiles_df.where(F.col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("representative"), F.min("size").alias("size"))
        )
        members_df = profiles_df.join(
            distinct_sets_df.drop("size"), "digest", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("representative", "doc_id").alias("representative"),
        )

        num_postings, num_samples = profiles_df.agg(
            F.sum("size"), F.sum(F.size("sampled"))
        ).first()
        num_partitions = choose_num_partitions(
            docs.sparkSession, num_postings or 0, _POSTINGS_PER_TASK
        )
        postings_df = _build_shared_postings(
            texts_df,
            width,
            num_partitions,
            _broadcast_hot_shingles(profiles_df, num_samples or 0),
        )
        representatives_df = distinct_sets_df.select(
            "representative",
            "size",
            _partition_id_column("representative", num_partitions),
        )
        left, right = (
            df.repartitionById(num_partitions, "lane").groupBy("lane")
            for df in (representatives_df, postings_df)
        )
        sets_df = left.cogroup(right).applyInArrow(
            lambda representatives, postings: _assemble_token_sets(
                representatives, postings, min_shared_percent
            ),
            "doc_id long, size long, tokens array<long>",
        )
        return cls(members_df, materialize(sets_df))


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Fewer than ``width`` words form one shingle."""
    words = Words.split(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad each text so that short texts fill a window and no window overlaps the next text.
    lengths = np.diff(words.bounds)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes = mix64(
            window_hashes ^ padded[offset : offset + len(window_hashes)]
        )

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    sorted_hashes = (
        np.sort(window_hashes[start : start + count])
        for start, count in zip(starts, counts)
    )
    return [hashes[_run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def _iter_shingle_hashes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            yield batch["doc_id"][text_slice].to_numpy(), shingle_hashes(
                batch["text"][text_slice], width
            )


def _profile_documents(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, shingle_sets in _iter_shingle_hashes(batches, width):
        sizes = np.array(list(map(len, shingle_sets)))
        hashes = np.concatenate(shingle_sets)
        sampling_hashes = mix64(
            hashes + np.repeat(mix64(doc_ids.view(np.uint64)), sizes)
        )
        sample_indices = np.flatnonzero(
            sampling_hashes % np.uint64(_SAMPLING_MODULUS) == 0
        )
        offsets = np.searchsorted(sample_indices, lengths_to_offsets(sizes))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "sampled": to_list_array(
                    hashes[sample_indices].view(np.int64), offsets
                ),
            }
        )


def _broadcast_hot_shingles(profiles_df: DataFrame, num_samples: int) -> Broadcast:
    """Broadcast sorted hot-shingle hashes and frequencies. A minimum sample share caps their number."""
    hot_shingles = (
        profiles_df.select(F.explode("sampled").alias("shingle"))
        .groupBy("shingle")
        .count()
        .where(F.col("count") >= max(_HOT_SAMPLES, num_samples / _MAX_HOT_SHINGLES))
        .toArrow()
        .sort_by("shingle")
    )
    lookup_table = (
        hot_shingles["shingle"].to_numpy(),
        hot_shingles["count"].to_numpy() * _SAMPLING_MODULUS,
    )
    return profiles_df.sparkSession.sparkContext.broadcast(lookup_table)


def _lookup_hot_frequency(hashes: np.ndarray, hot_shingles: Broadcast) -> np.ndarray:
    """Return the estimated frequency of each hot shingle, and 0 for all other shingles."""
    hot_hashes, frequencies = hot_shingles.value
    indices = (
        pc.index_in(hashes, pa.array(hot_hashes)).fill_null(len(hot_hashes)).to_numpy()
    )
    return np.append(frequencies, 0)[indices]


def _build_shared_postings(
    texts_df: DataFrame, width: int, num_partitions: int, hot_shingles: Broadcast
) -> DataFrame:
    """Return postings of shingles that occur more than once, grouped by document partition (``lane``)."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _iter_shingle_hashes(batches, width):
            hashes = np.concatenate(shingle_sets).view(np.int64)
            doc_ids = np.repeat(ids, list(map(len, shingle_sets)))
            buckets = hashes % num_partitions
            is_hot = _lookup_hot_frequency(hashes, hot_shingles) > 0
            buckets[is_hot] = _compute_partition_ids(doc_ids[is_hot], num_partitions)
            yield _group_by_key("bucket", buckets, docs=doc_ids, hashes=hashes)

    def encode_shared_shingles(bucket: pa.Table) -> pa.Table:
        doc_ids, hashes = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("docs", "hashes")
        )
        order = np.argsort(hashes)
        doc_ids, hashes = doc_ids[order], hashes[order]
        counts = np.diff(_run_offsets(hashes))
        estimates = _lookup_hot_frequency(hashes, hot_shingles)
        frequency = np.where(estimates > 0, estimates, np.repeat(counts, counts))
        shared_indices = np.flatnonzero(frequency > 1)
        shared_indices = shared_indices[np.argsort(doc_ids[shared_indices])]
        frequency_bins = np.minimum(8 * np.log2(frequency[shared_indices]), 255).astype(
            np.int64
        )
        tokens = frequency_bins << 55 | (hashes[shared_indices] >> 9) & (2**55 - 1)
        partition_ids = _compute_partition_ids(doc_ids[shared_indices], num_partitions)
        return pa.table(
            _group_by_key(
                "lane", partition_ids, docs=doc_ids[shared_indices], tokens=tokens
            )
        )

    return (
        texts_df.mapInArrow(
            emit_postings, "bucket int, docs array<long>, hashes array<long>"
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            encode_shared_shingles, "lane int, docs array<long>, tokens array<long>"
        )
    )


def _assemble_token_sets(
    representatives: pa.Table, postings: pa.Table, min_shared_percent: int
) -> pa.Table:
    doc_ids, tokens = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("docs", "tokens")
    )
    order = np.argsort(doc_ids)
    doc_ids, tokens = doc_ids[order], tokens[order]
    representative_ids = representatives["representative"].to_numpy()
    sizes = representatives["size"].to_numpy()
    starts = np.searchsorted(doc_ids, representative_ids)
    shared_counts = np.searchsorted(doc_ids, representative_ids, side="right") - starts
    is_candidate = 100 * shared_counts >= min_shared_percent * sizes
    tokens = tokens[concat_ranges(starts[is_candidate], shared_counts[is_candidate])]
    offsets = lengths_to_offsets(shared_counts[is_candidate])
    for start, stop in pairwise(offsets):
        tokens[start:stop].sort()
    token_lists = to_list_array(tokens, offsets)
    return pa.table(
        {
            "doc_id": representative_ids[is_candidate],
            "size": sizes[is_candidate],
            "tokens": token_lists,
        }
    )


def _group_by_key(name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per key, collecting each column's values into a list."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    offsets = _run_offsets(keys[order])
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.record_batch(
        {name: keys[order[offsets[:-1]]].astype(np.int32)} | list_columns
    )


def _run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _partition_id_column(doc_id: str, num_partitions: int) -> Column:
    """Partition ids evenly using one Lehmer RNG step, which Spark and NumPy compute identically."""
    return (
        (F.pmod(doc_id, F.lit(_PRIME)) * _LEHMER % _PRIME % num_partitions)
        .cast("int")
        .alias("lane")
    )


def _compute_partition_ids(doc_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    return doc_ids % _PRIME * _LEHMER % _PRIME % num_partitions
