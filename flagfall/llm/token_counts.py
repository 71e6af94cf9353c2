"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table mapping the corpus's most frequent pre-tokens to their token
counts. Misses fall back to a per-worker cache in front of the tokenizer. Texts are counted within
their input partition, so neither the lookup nor the sum shuffles any pre-tokens.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import to_list_array, to_byte_buffer, mix64, iter_text_slices
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.tokenizing import Tokenizer

# Slots store the pre-token itself rather than its hash, so collisions cannot cause false hits.
_SLOT_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u8"), ("tokens", "i1")])
_MAX_KEY_BYTES = 15
_MAX_PROBES = 3
_NOT_FOUND = -1

_SUMMARY_SCHEMA = "pretoken array<string>, count array<long>"
_SUMMARIES_PER_MERGE = 32


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, lookup_table: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding special tokens.

    Null or empty texts count as 0. All rows are preserved, including duplicates and rows without an
    id, and an existing ``n_tokens`` column is overwritten. ``lookup_table`` only affects performance:
    reusing one from :func:`build_token_count_table` saves a pass, even if it was built on an earlier
    corpus, provided the tokenizer is the same.
    """
    lookup_table = (
        build_token_count_table(docs, tokenizer)
        if lookup_table is None
        else lookup_table
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(lookup_table)

    @F.arrow_udf("long")
    def n_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                pretokens = tokenizer.pretokens(texts[text_slice])
                token_counts = lookup_token_counts(
                    broadcast_table.value, pretokens.distinct
                )
                is_miss = token_counts == _NOT_FOUND
                token_counts[is_miss] = tokenizer.lengths(
                    pretokens.distinct.filter(is_miss)
                )
                yield pa.array(pretokens.totals(token_counts))

    return docs.withColumn("n_tokens", n_tokens_udf(sanitize_text()))


def build_token_count_table(
    docs: DataFrame, tokenizer: Tokenizer, entries: int = 65_536
) -> np.ndarray:
    """Build a hash table of token counts for up to ``entries`` frequent pre-tokens (34 bytes each).

    Each task maintains one top-k summary of that size for its partition. The summaries are merged by
    tree aggregation, so neither a task nor the driver holds more than a few of them.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_chunks = (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        )
        partial_counts = (
            (words.distinct, np.bincount(words.codes))
            for words in map(tokenizer.pretokens, text_chunks)
        )
        yield _merge_top_counts(partial_counts, entries)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            (pretokens.values, counts.values)
            for batch in batches
            for pretokens, counts in zip(batch["pretoken"], batch["count"])
        )
        yield _merge_top_counts(partial_counts, entries)

    texts_df = docs.select(sanitize_text().alias("text"))
    summaries_df = texts_df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    num_partitions = texts_df.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    top_pretokens = summaries_df.toArrow()["pretoken"].combine_chunks().flatten()
    return _build_hash_table(
        top_pretokens, np.array(tokenizer.lengths(top_pretokens), np.int8), 2 * entries
    )


def lookup_token_counts(table: np.ndarray, pretokens: pa.Array) -> np.ndarray:
    """Return the token count of each pre-token, or -1 if it is not in the table."""
    head, tail, initial_slots = _compute_hash_keys(pretokens, len(table))
    token_counts = np.full(len(pretokens), _NOT_FOUND)
    for probe in range(_MAX_PROBES):
        slots = table.take(initial_slots + probe, mode="wrap")
        is_hit = (slots["head"] == head) & (slots["tail"] == tail)
        token_counts[is_hit] = slots["tokens"][is_hit]
    return token_counts


def _merge_top_counts(partial_counts: Iterable[tuple], entries: int) -> pa.RecordBatch:
    """Merge partial pre-token counts into one top-k summary row, sorted by descending count."""
    top_counts = pa.schema({"pretoken": pa.string(), "count": pa.int64()}).empty_table()
    for pretokens, counts in partial_counts:
        fits_key = pc.less_equal(pc.binary_length(pretokens), _MAX_KEY_BYTES)
        new_counts = (
            pa.table([pretokens, counts], names=top_counts.column_names)
            .filter(fits_key)
            .cast(top_counts.schema)
        )
        grouped = pa.concat_tables([top_counts, new_counts]).group_by(
            "pretoken", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            top_counts.column_names
        )
        top_counts = totals.take(
            np.argsort(-totals["count"].to_numpy(), kind="stable")[:entries]
        )
    list_columns = [
        to_list_array(column.combine_chunks(), [0, len(top_counts)])
        for column in top_counts.columns
    ]
    return pa.record_batch(list_columns, names=top_counts.column_names)


def _build_hash_table(
    pretokens: pa.Array, token_counts: np.ndarray, num_slots: int
) -> np.ndarray:
    """Build a linear-probing table. Earlier keys take priority; keys over the probe limit are dropped."""
    table = np.zeros(num_slots, _SLOT_DTYPE)
    table["tokens"] = _NOT_FOUND
    head, tail, initial_slots = _compute_hash_keys(pretokens, num_slots)
    records = np.rec.fromarrays([head, tail, token_counts], dtype=_SLOT_DTYPE)
    pending = np.arange(len(records))
    for probe in range(_MAX_PROBES):
        slots, first_indices = np.unique(
            (initial_slots[pending] + probe) % num_slots, return_index=True
        )
        is_free = table["tokens"][slots] == _NOT_FOUND
        table[slots[is_free]] = records[pending[first_indices[is_free]]]
        pending = np.delete(pending, first_indices[is_free])
    return table


def _compute_hash_keys(
    pretokens: pa.Array, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and length into two integers, and compute its initial slot."""
    data, offsets = to_byte_buffer(pretokens)
    width = _MAX_KEY_BYTES + 1
    lengths = np.diff(offsets)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    keys *= np.arange(width) < lengths[:, None]
    keys[:, -1] = np.minimum(lengths, width)
    head, tail = keys.view("<u8").T
    return (
        head,
        tail,
        (mix64(mix64(head) ^ tail) % np.uint64(num_slots)).astype(np.int64),
    )
