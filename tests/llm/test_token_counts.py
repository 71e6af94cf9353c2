"""Tests that token counts match those of the reference tokenizer libraries."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from flagfall.llm import batches, queries
from flagfall.llm.token_counts import (
    count_tokens,
    build_token_count_table,
    lookup_token_counts,
)
from flagfall.llm.tokenizing import (
    ID_DTYPE,
    UNICODE_STABLE_CHARACTERS,
    Tokenizer,
    tokenizer_path,
)
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    read_corpus_texts,
    with_conflicting_columns,
)

VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"   \n\t\r.,'1é語▁\u00a0\u3000\u2028",
    "the",
    "'s",
    "ing",
    "<s>",
    "<|endoftext|>",
]


def library_encoder(vocabulary):
    path = tokenizer_path(vocabulary)
    if vocabulary.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_token_counts_match_library_for_edge_case_and_random_texts(spark, vocabulary):
    rng = Random(0)
    encode = library_encoder(vocabulary)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3000)
    )
    rows = [*edge_case_rows(), *enumerate(random_texts, 100)]
    tokenizer = Tokenizer.load(spark, tokenizer_path(vocabulary))
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_fast_path_token_ids_match_library(spark):
    stable_chars = re.findall(
        f"[{UNICODE_STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    words = [f" a{char}'s1{char}'s.{char}{char}'s\n\n{char}" for char in stable_chars]
    actual = Tokenizer.load(spark, tokenizer_path(VOCABULARIES[1])).ids(pa.array(words))
    expected = map(library_encoder(VOCABULARIES[1]), words)
    assert [np.frombuffer(ids, ID_DTYPE).tolist() for ids in actual] == list(expected)


def test_token_counts_query_covers_all_documents_without_shuffle(spark, small_data):
    encode = library_encoder(VOCABULARIES[0])
    expected = [
        (doc_id, len(text.encode()), n_tokens := len(encode(text)), n_tokens > 4096)
        for doc_id, text in read_corpus_texts(small_data).items()
    ]
    counts_df = queries.token_counts(spark, small_data)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows_equal(counts_df, expected)


def test_lookup_table_matches_only_exact_frequent_pretokens(spark):
    tokenizer = Tokenizer.load(spark, tokenizer_path(VOCABULARIES[0]))
    docs_df = documents(
        spark, [(n, f"the abcdefghijklmn the rare{n}") for n in range(60)]
    )
    pretokens = [
        " the",
        " abcdefghijklmn",
        " rare1",
        " the\0",
        " abcdefghijklmno",
        " th",
    ]
    counts = lookup_token_counts(
        build_token_count_table(docs_df, tokenizer, entries=2), pa.array(pretokens)
    )
    assert counts.tolist() == [
        1,
        len(library_encoder(VOCABULARIES[0])(pretokens[1][1:])),
        *[-1] * 4,
    ]


def test_worker_cache_is_bounded_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(batches, "_CACHE_ENTRIES", 10)
    cache, cache_misses = {}, []

    def compute_lengths(words):
        cache_misses.extend(words)
        return list(map(len, words))

    for i in range(100):
        words = ["common", str(i), "long" * 20]
        assert batches.get_or_compute(cache, pa.array(words), compute_lengths) == list(
            map(len, words)
        )
    assert len(cache) <= 11 and cache_misses.count("common") == 1


def test_load_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.load(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
