"""Builders for small synthetic corpora, and reference implementations of the operators."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
SCHEMAS = {
    "documents": dict(
        doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
    ),
    "labels": dict(doc_id=_LONG, quality=_INT, toxic=_INT),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
    "embeddings": dict(vec_id=_LONG, embedding=pa.list_(pa.float32())),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces  ",
    "it's <|endoftext|> and <s> or </s>\n\n next",
    "a\u00a0 b\u3000  c▁ ▁d \u0085 e\x1c f\u2003 \ng",
    "naïve 日本語 😀 İSTANBUL e\u0301 \x00 \ufeff end.\r\n",
    "x" * 100_000,
    "word " * 30_000,
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMN_NAMES = """
    score label size spans n_tokens piece start length ids offset sequence_id row rank order copies
    sources tree content payload original tokens group block lane vector count place value
""".split()

_SYLLABLES = "ba ko mi ren sa tu vel on ith ar que dor fen lu pa zi".split()


def random_text(rng: Random, num_words: int) -> str:
    """Generate sentences and lines of random nonsense words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([*[" "] * 14, ". ", ".\n"]) for word in words
    ).strip()


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling omitted columns with nulls."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table("documents", rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in _CONFLICTING_COLUMN_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with IDs, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_corpus_texts(data_dir: str) -> dict[int, str | None]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: Mapping[int, frozenset], threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return both IDs, intersection size and union size for pairs meeting the Jaccard threshold."""
    pairs = []
    for a, b in combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            pairs.append((a, b, intersection_size, union_size))
    return pairs


def reference_connected_components(
    ids: Iterable[int], edges: Sequence[Sequence[int]]
) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in ids}
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
