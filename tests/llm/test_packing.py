"""Tests that packing places each token once and uses as few sequences as per-piece packing."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import tokenizers

from flagfall.llm import queries
from flagfall.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from flagfall.llm.tokenizing import Tokenizer, tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_corpus_texts,
    with_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(VOCABULARY_FILE)
    )
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def validated_sequence_lengths(placements, capacity):
    """Assert (sequence, offset, length) rows are contiguous and fit; return sorted sequence lengths."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id] and offset + length <= capacity
        seq_lengths[sequence_id] += length
    return sorted(seq_lengths.values())


def reference_sequence_lengths(lengths, capacity):
    large_pieces = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_pieces:
        seq_lengths.append(large_pieces.pop())
        if candidate_pieces := [
            length for length in large_pieces if seq_lengths[-1] + length <= capacity
        ]:
            large_pieces.remove(candidate_pieces[-1])
            seq_lengths[-1] += candidate_pieces[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            used for used in seq_lengths if used + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(candidate_bins))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def test_histogram_plan_matches_reference_packing():
    rng = Random(0)
    for _ in range(400):
        capacity = rng.randint(1, 40)
        length_choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        lengths = rng.choices(length_choices, k=rng.randint(0, 80))
        placements = [
            (
                slots.first_sequence + sequence,
                slots.offset + i * slots.length,
                slots.length,
            )
            for slots in plan_slots(Counter(lengths), capacity)
            for sequence in range(slots.sequences)
            for i in range(slots.each)
        ]
        assert sorted(length for *_, length in placements) == sorted(lengths)
        assert validated_sequence_lengths(
            placements, capacity
        ) == reference_sequence_lengths(lengths, capacity)


def test_edge_case_documents_round_trip_through_packing(spark):
    rng, capacity = Random(1), 100
    rows = [*edge_case_rows(), *((100 + n, random_text(rng, n)) for n in range(80))]
    tokenizer = Tokenizer.load(spark, tokenizer_path(VOCABULARY_FILE))
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), tokenizer, capacity
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS row", "0 AS offset"), capacity
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()
    unpacked_pieces = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in placements
    ]
    assert_rows_equal(unpacked_pieces, expected_pieces(rows, capacity))
    assert validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in placements], capacity
    )


def test_packed_sequences_cover_all_documents_with_high_utilization(spark, small_data):
    placements = queries.packed_sequences(spark, small_data).collect()
    pieces = expected_pieces(read_corpus_texts(small_data).items(), 2048)
    assert_rows_equal(
        [row[:5] for row in placements], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    seq_lengths = validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in placements], 2048
    )
    assert seq_lengths == reference_sequence_lengths(
        [row.length for row in placements], 2048
    )
    assert sum(seq_lengths) > 0.99 * 2048 * len(seq_lengths)


@pytest.mark.parametrize("length", [0, 11, None])
def test_plan_slots_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_slots({length: 1}, 10)
