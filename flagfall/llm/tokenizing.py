"""Wrappers for pretrained tokenizers that cache by pre-token, so each is encoded only once.

A *pre-token* here is a word with its leading spaces. In the supported vocabularies no token spans
two pre-tokens, so a text's token ids are the concatenation of its pre-tokens' ids.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from flagfall.llm.batches import (
    Words,
    lengths_to_offsets,
    get_or_compute,
    from_byte_buffer,
    to_byte_buffer,
)

ID_DTYPE = np.dtype("<u4")

_SPACE_BYTE = 0x20
_PRETOKENS_PER_CALL = 256
_PROBE_TEXT = " One of the  words,\n and\tit's 12 345 \u00a0 ▁ café 日本 語 <s> <|endoftext|> end "

# The pre-tokenization regex for byte-level BPE, and the bytes that map to their own code points.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Unicode ranges old enough that all regex engines classify them identically: Latin, Greek, Cyrillic,
# punctuation, kana, the basic CJK ideographs and Hangul.
UNICODE_STABLE_CHARACTERS = (
    "\x00-\u052f\u2000-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
)
_MAX_FAST_PATH_WORD_LENGTH = 256
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31


class _TokenizersEncoder:
    """Encoder for a Hugging Face ``tokenizer.json`` file.

    With a standard byte-level BPE vocabulary, most words take a fast path through tiktoken, which
    applies the same merges several times faster. Everything else falls back to ``tokenizers``.
    """

    def __init__(self, model: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(model)
        self._library.no_truncation()
        self._library.no_padding()
        self._quick = _to_tiktoken_encoding(self._library)
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._unusual = "|".join(
            [f"[^{UNICODE_STABLE_CHARACTERS}]", *map(re.escape, added_tokens)]
        )

    def whole(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode(self, pretokens: list[str]) -> pa.BinaryArray:
        if self._quick is None:
            return self._by_library(pretokens)
        words = pa.array(pretokens, pa.string())
        too_long = pc.greater(pc.binary_length(words), _MAX_FAST_PATH_WORD_LENGTH)
        needs_fallback = pc.or_(
            too_long, pc.match_substring_regex(words, self._unusual)
        )
        fast_path_words = pc.if_else(needs_fallback, "", words).to_numpy(
            zero_copy_only=False
        )
        ids = self._quick.encode_to_numpy(
            _SEPARATOR.join([*fast_path_words, ""]), allowed_special="all"
        )
        lengths = np.diff(np.flatnonzero(ids == _SEPARATOR_ID), prepend=-1) - 1
        fallback_ids = self._by_library(words.filter(needs_fallback).to_pylist())
        return pc.replace_with_mask(
            _pack_ids_per_word(ids[ids != _SEPARATOR_ID], lengths),
            needs_fallback,
            fallback_ids,
        )

    def _by_library(self, pretokens: list[str]) -> pa.BinaryArray:
        ids, lengths = [], []
        for chunk in batched(pretokens, _PRETOKENS_PER_CALL):
            encoded = self._library.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(chunk)
            ).tolist()
        return _pack_ids_per_word(ids, lengths)


def _to_tiktoken_encoding(
    hf_tokenizer: tokenizers.Tokenizer,
) -> tiktoken.Encoding | None:
    """Convert the vocabulary to a tiktoken encoding, or return None if the token ids could differ.

    tiktoken ranks merges by the resulting token rather than by the pair. The two are equivalent if
    ids increase in merge order and every merged token encodes to itself.
    """
    config = json.loads(hf_tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or byte_level_config.items() - pre_tokenizer.items()
    ):
        return None
    vocabulary = model["vocab"]
    merged_tokens = map("".join, model["merges"])
    ids = {
        token: vocabulary[token]
        for token in merged_tokens
        if len(hf_tokenizer.model.tokenize(token)) == 1
    }
    if len(ids) < len(model["merges"]) or list(ids.values()) != sorted(ids.values()):
        return None

    non_printable_bytes = sorted({*range(256)} - {*_PRINTABLE_BYTES})
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(non_printable_bytes, 256)
    )
    if not all(chr(code_point) in vocabulary for code_point in byte_decoder):
        return None
    ids |= {chr(code_point): vocabulary[chr(code_point)] for code_point in byte_decoder}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ids.items()
    }
    special_tokens = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "byte level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


class _SentencePieceEncoder:
    """Encoder for a SentencePiece ``.model`` file.

    SentencePiece prepends a space to every input. :meth:`prepare` adds that space once per text, and
    each pre-token is encoded with a dummy prefix word that absorbs the automatic one.
    """

    _DUMMY = "a"

    def __init__(self, model: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def whole(self, text: str) -> list[int]:
        return self._library.encode(text)

    def prepare(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, "▁", " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def encode(self, pretokens: list[str]) -> pa.BinaryArray:
        prefix_length = len(self.whole(self._DUMMY))
        encoded = self._library.encode(
            [self._DUMMY + word for word in pretokens], num_threads=1
        )
        token_ids = pc.list_slice(
            pa.array(encoded, pa.list_(pa.uint32())), prefix_length
        )
        return _pack_ids_per_word(
            token_ids.flatten().to_numpy(), token_ids.value_lengths().to_numpy()
        )


_ENCODERS = {".json": _TokenizersEncoder, ".model": _SentencePieceEncoder}


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that can be used inside Spark tasks.

    The model file is broadcast, so it only needs to exist on the driver. Each Python worker reuses
    its copy of the broadcast across tasks, and stores its encoder and bounded caches in that copy.
    """

    suffix: str
    worker_state: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Load a ``.json`` or ``.model`` file. Raise ValueError if its tokens cross word boundaries."""
        suffix = Path(path).suffix
        if suffix not in _ENCODERS:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        model = Path(path).read_bytes()
        encoder = _ENCODERS[suffix](model)
        words = _split_words(encoder.prepare(pa.array([_PROBE_TEXT])))
        ids_per_word = encoder.encode(words.distinct.take(words.codes).to_pylist())
        if to_byte_buffer(ids_per_word)[0].view(ID_DTYPE).tolist() != encoder.whole(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} does not encode a text word by word")
        return cls(suffix, spark.sparkContext.broadcast({"model": model}))

    def pretokens(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens. Texts must not be null."""
        return _split_words(self._encoder().prepare(texts))

    def lengths(self, pretokens: pa.Array) -> list[int]:
        """Return the token count of each pre-token."""
        return self._through_cache("lengths", pretokens, _count_ids)

    def ids(self, pretokens: pa.Array) -> list[bytes]:
        """Return the token ids of each pre-token, packed as little-endian unsigned 32-bit integers."""
        return self._through_cache(
            "ids", pretokens, lambda ids: ids.to_numpy(zero_copy_only=False)
        )

    def _through_cache(
        self, cache_name: str, pretokens: pa.Array, transform: Callable
    ) -> list:
        cache = self.worker_state.value.setdefault(cache_name, {})
        encoder = self._encoder()
        return get_or_compute(
            cache, pretokens, lambda misses: transform(encoder.encode(misses)).tolist()
        )

    def _encoder(self) -> _TokenizersEncoder | _SentencePieceEncoder:
        state = self.worker_state.value
        if "encoder" not in state:
            state["encoder"] = _ENCODERS[self.suffix](state["model"])
        return state["encoder"]


def _pack_ids_per_word(ids: Sequence[int], lengths: Sequence[int]) -> pa.BinaryArray:
    data = np.asarray(ids, ID_DTYPE).view(np.uint8)
    return from_byte_buffer(
        data, lengths_to_offsets(lengths) * ID_DTYPE.itemsize, pa.binary()
    )


def _count_ids(ids: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(ids).to_numpy() // ID_DTYPE.itemsize


def _split_words(texts: pa.Array) -> Words:
    """Split before each space that follows a non-whitespace character.

    Skipping a split is always safe. To avoid decoding UTF-8, no split is made after any character
    that shares a lead byte with non-ASCII whitespace: C2, E1, E2 or E3.
    """
    data, text_offsets = to_byte_buffer(texts)
    space_indices = np.flatnonzero(data == _SPACE_BYTE)
    prev1, prev2, prev3 = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_word = (
        (prev1 > _SPACE_BYTE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[follows_word]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        from_byte_buffer(data, word_offsets, pa.string()),
        np.searchsorted(word_offsets, text_offsets),
    )
