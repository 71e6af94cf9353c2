"""Bin-pack tokenized documents into training sequences using large-item matching and best fit.

A piece longer than a third of the capacity is *large*, so a sequence holds at most two of them.
Large pieces are paired greedily, longest first, each with the longest other piece that fits. The
remaining pieces are then packed using best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size depends on the capacity rather than the corpus size. Each piece is then assigned a slot by its
rank among pieces of the same length. The result is one global packing, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    concat_ranges,
    to_byte_buffer,
    iter_text_slices,
)
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.tokenizing import ID_DTYPE, Tokenizer
from flagfall.operators.numbering import with_row_number
from flagfall.workspace import materialize

CAPACITY = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece
    can be shorter than ``capacity``. A null or empty text yields just the EOS token. Every row is
    processed, including those with duplicate or null ids. Other columns are not read.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, token_counts = _encode(tokenizer, batch["text"][row_slice], eos_id)
                piece_counts = -(-token_counts // capacity)
                doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                stop = (
                    token_counts[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                length = np.minimum(stop, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": stop - length,
                        "length": length,
                        "ids": from_byte_buffer(
                            ids,
                            lengths_to_offsets(length) * ID_DTYPE.itemsize,
                            pa.binary(),
                        ),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are preserved, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are
    ordered by a hash of ``doc_id`` and ``piece``, so reruns give the same result. Duplicate rows
    each get their own slot. Sequences are numbered by the length of their first piece, so shuffle
    them before training. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            "length",
            F.xxhash64("doc_id", "piece").alias("order"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    plan = plan_slots(dict(materialized.groupBy("length").count().collect()), capacity)
    slots = pieces.sparkSession.createDataFrame(
        pa.table(
            list(np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T),
            Slots._fields,
        )
    )
    ranked = with_row_number(
        materialized.drop("piece"), ["length"], ["order", "row"], "rank"
    )
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("slot", F.col("rank") - 1 - F.col("earlier"))
        .where(
            (F.col("slot") >= 0) & (F.col("slot") < F.col("sequences") * F.col("each"))
        )
        .select(
            "row",
            (F.col("first_sequence") + F.expr("slot div each")).alias("sequence_id"),
            (F.col("offset") + F.col("slot") % F.col("each") * F.col("length")).alias(
                "offset"
            ),
        )
    )
    return materialized.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and ordered ``doc_ids``/``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class Slots(NamedTuple):
    """A block of slots for pieces of one ``length`` across consecutive sequences.

    Every sequence in the block holds ``each`` pieces, starting at ``offset``.
    """

    length: int
    earlier: int
    first_sequence: int
    sequences: int
    offset: int
    each: int


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a packing plan from a histogram of piece lengths.

    ``earlier`` is the number of pieces of the same length assigned to previous blocks. Sequences
    with the same layout are handled as one group. Each length creates or splits only a few groups,
    and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the plan's size is
    bounded by the capacity alone.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens")
    plan = _PackingPlan(capacity)
    _pair_large_pieces(
        plan, {length: n for length, n in counts.items() if 3 * length > capacity}
    )
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        _fill_gaps(plan, length, counts[length])
    return plan.slots


class _SequenceGroup(NamedTuple):
    gap: int
    first: int
    sequences: int


class _PackingPlan:
    """The slots allocated so far, and the sequence groups sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.slots: list[Slots] = []
        self.runs: list[_SequenceGroup] = []
        self._opened = 0
        self._placed: Counter[int] = Counter()

    def open(self, num_sequences: int) -> _SequenceGroup:
        self._opened += num_sequences
        return _SequenceGroup(
            self.capacity, self._opened - num_sequences, num_sequences
        )

    def put(self, group: _SequenceGroup, length: int, each: int = 1) -> _SequenceGroup:
        offset = self.capacity - group.gap
        num_assigned = self._placed[length]
        self.slots.append(
            Slots(length, num_assigned, group.first, group.sequences, offset, each)
        )
        self._placed[length] += each * group.sequences
        return group._replace(gap=group.gap - each * length)


def _pair_large_pieces(plan: _PackingPlan, remaining: dict[int, int]) -> None:
    lengths = sorted(remaining)
    while lengths:
        length = lengths.pop()
        if 2 * length <= plan.capacity and remaining[length] > 1:
            num_pairs, remaining[length] = divmod(remaining[length], 2)
            insort(plan.runs, plan.put(plan.open(num_pairs), length, each=2))
        while remaining[length] and (
            num_candidates := bisect_right(lengths, plan.capacity - length)
        ):
            match_length = lengths[num_candidates - 1]
            num_pairs = min(remaining[length], remaining[match_length])
            insort(
                plan.runs,
                plan.put(plan.put(plan.open(num_pairs), length), match_length),
            )
            remaining[length] -= num_pairs
            remaining[match_length] -= num_pairs
            if not remaining[match_length]:
                del lengths[num_candidates - 1]
        if remaining[length]:
            insort(plan.runs, plan.put(plan.open(remaining[length]), length))


def _fill_gaps(plan: _PackingPlan, length: int, count: int) -> None:
    """Pack ``count`` pieces of the given ``length`` using best fit.

    The best-fitting sequence remains the best fit as it fills, so it takes as many pieces as fit.
    """
    while count:
        best_fit_idx = bisect_left(plan.runs, (length,))
        if best_fit_idx < len(plan.runs):
            group = plan.runs.pop(best_fit_idx)
        else:
            group = plan.open(-(-count // (plan.capacity // length)))
        pieces_per_sequence = min(group.gap // length, count)
        num_used = min(group.sequences, count // pieces_per_sequence)
        insort(
            plan.runs,
            plan.put(group._replace(sequences=num_used), length, pieces_per_sequence),
        )
        if num_used < group.sequences:
            insort(
                plan.runs,
                _SequenceGroup(
                    group.gap, group.first + num_used, group.sequences - num_used
                ),
            )
        count -= num_used * pieces_per_sequence


def _encode(
    tokenizer: Tokenizer, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of token ids, with EOS after each text, and the token count per text."""
    pretokens = tokenizer.pretokens(texts)
    eos_bytes = np.array([eos_id], ID_DTYPE).tobytes()
    encoded = pa.array([*tokenizer.ids(pretokens.distinct), eos_bytes], pa.binary())
    codes = np.insert(pretokens.codes, pretokens.bounds[1:], len(pretokens.distinct))
    ids, offsets = to_byte_buffer(encoded.take(codes))
    return (
        ids,
        np.diff(offsets[pretokens.bounds + np.arange(len(texts) + 1)])
        // ID_DTYPE.itemsize,
    )
