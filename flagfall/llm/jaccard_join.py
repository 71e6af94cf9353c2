"""Exact Jaccard similarity self-join on shingle sets, using prefix filtering (rarest tokens first).

Based on PPJoin+ (Xiao, Wang, Lin and Yu, WWW 2008). Under a global token ordering, similar sets
must share a token within short prefixes, so only prefix tokens are used as join keys. Each prefix
token has a ``reach``: the maximum size of a set that could still match if this were the first
common token. Checking each side's size against the other's reach applies both the length filter and
the positional filter. Remaining candidates go through the suffix filter and are verified once.

A large cluster of near-duplicates has a quadratic number of edges, but far fewer are needed to
connect it, so connected components are computed in two passes. The first compares each set with one
*anchor* set per prefix token. The second runs the full join, but only between sets that are still
in different components.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numbers import integer_divide
from flagfall.llm.batches import concat_ranges
from flagfall.llm.corpus import deduplicate_by_id
from flagfall.llm.shingles import ShingleSets
from flagfall.operators.components import connected_components
from flagfall.workspace import materialize

_TOKENS_PER_TILE = 200_000
_MIN_TILE_FRACTION = 0.1
_SUFFIX_PROBES = 16
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A text with no words has an empty set and never matches. Rows with a null id are dropped and
    the rest are deduplicated by id. Only the ``doc_id`` and ``text`` columns are read.
    """

    shingles: ShingleSets
    percent: int

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_size: int = 5, percent: int = 75
    ) -> "JaccardJoin":
        """Build the join from ``docs``, using shingles of ``shingle_size`` words."""
        if shingle_size < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100"
            )
        return cls(ShingleSets.of(docs, shingle_size, percent), percent)

    def links(self) -> DataFrame:
        """Return all matching representative pairs ``a`` < ``b``, with ``shared``/``union`` sizes.

        ``shingles.members`` maps documents to their representatives. A cluster of near-duplicates
        produces a quadratic number of pairs, which :meth:`components` avoids.
        """
        sets = _to_singleton_groups(self.shingles.sets)
        return self._verify(sets, self._other_groups_in_reach(sets), smaller_only=True)

    def components(self) -> DataFrame:
        """Return each ``doc_id``, its ``n_shingles`` and the minimum id in its component."""
        sets = self.shingles.sets
        anchor_pairs = materialize(self._anchors_in_reach(sets))
        anchor_components = connected_components(
            self._verify(_to_singleton_groups(sets), anchor_pairs, smaller_only=False)
        )

        compared_anchors = anchor_pairs.groupBy("doc_id").agg(
            F.collect_list("group").alias("tried")
        )
        grouped = materialize(
            sets.join(anchor_components.toDF("doc_id", "group"), "doc_id", "left")
            .join(compared_anchors, "doc_id", "left")
            .withColumn("group", F.coalesce("group", "doc_id"))
        )
        cross_group_edges = self._verify(
            grouped, self._other_groups_in_reach(grouped), smaller_only=True
        )
        merged_groups = connected_components(cross_group_edges).toDF("group", "merged")

        labels = (
            grouped.join(merged_groups, "group", "left")
            .select("doc_id", F.coalesce("merged", "group"))
            .toDF("representative", "least")
        )
        return self.shingles.members.join(labels, "representative", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("least", "representative").alias("component_id"),
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Explode each set into one row per prefix token.

        Shingles unique to one document are not in ``tokens``, but are treated as sorting first.
        """
        size, num_shared = F.col("size"), F.size("tokens")
        prefix_length = num_shared - integer_divide(size * self.percent + 99, 100) + 1
        base_cols = [
            name for name in ("doc_id", "size", "group") if name in sets.columns
        ]
        prefix = F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
            "at", "token"
        )
        suffix_length = (F.col("shared") - F.col("at")).cast("long")
        max_match_size = (
            integer_divide(suffix_length * (100 + self.percent), self.percent) - size
        )
        exploded = sets.withColumn("shared", num_shared).select(
            *base_cols, "shared", prefix
        )
        return exploded.select(*base_cols, "token", max_match_size.alias("reach"))

    def _anchors_in_reach(self, sets: DataFrame) -> DataFrame:
        """Return candidate pairs of each set and the anchors of its prefix tokens.

        A token's anchor is the set with the largest ``reach``. Its id is returned as ``group``.
        """
        prefixes = self._prefixes(sets)
        max_by_reach = F.max(F.struct("reach", "doc_id", "size"))
        anchors = _aggregate_for_skew_join(
            prefixes, "token", anchor=max_by_reach, holders=F.count("*")
        )
        doc_id = F.col("doc_id")
        anchor_id = F.col("anchor.doc_id")
        return (
            prefixes.join(anchors.where("holders > 1"), "token")
            .where(doc_id != anchor_id)
            .where("anchor.size <= reach AND size <= anchor.reach")
            .groupBy(
                F.least(doc_id, anchor_id).alias("a"),
                F.greatest(doc_id, anchor_id).alias("b"),
            )
            .agg(F.min(doc_id), F.min_by("size", doc_id), F.max(anchor_id))
            .drop("a", "b")
            .toDF("doc_id", "size", "group")
        )

    def _other_groups_in_reach(self, sets: DataFrame) -> DataFrame:
        """For each set, find other groups that may contain a smaller candidate passing the filters.

        The smaller set of a pair only needs tokens whose ``reach`` is at least its own size. These
        are pre-aggregated by group, so a set joins to a large group once per token rather than
        once per member.
        """
        prefixes = self._prefixes(sets)
        group_bounds = (
            prefixes.where("reach >= size")
            .groupBy("token", F.col("group").alias("other"))
            .agg(
                F.min(F.struct("size", "doc_id")).alias("least"),
                F.max("reach").alias("farthest"),
            )
        )
        return materialize(
            prefixes.join(group_bounds, "token")
            .where("group != other AND least < struct(size, doc_id)")
            .where("least.size <= reach AND size <= farthest")
            .select("doc_id", "size", F.col("other").alias("group"))
            .distinct()
        )

    def _verify(
        self, sets: DataFrame, probes: DataFrame, smaller_only: bool
    ) -> DataFrame:
        """Compare each set in ``probes`` with the members of its candidate ``group``.

        Returns edges between groups. A group's members and probes are both hashed into buckets of
        bounded size. Each *tile* (one member bucket and one probe bucket) runs in a single task.
        """
        members = sets.select(*probes.columns, F.lit(False).alias("probing"))
        both_sides = members.unionByName(probes.withColumn("probing", F.lit(True)))
        is_probe = F.col("probing")

        def size_in_tiles(side: Column) -> Column:
            return F.sum(F.when(side, F.col("size"))) / _TOKENS_PER_TILE

        def bucket_or_replicate(side: Column, num_buckets_col: str) -> Column:
            bucket = F.array(F.pmod(F.xxhash64("doc_id"), num_buckets_col))
            return F.explode(
                F.when(side, bucket).otherwise(
                    F.sequence(F.lit(0), F.col(num_buckets_col) - 1)
                )
            )

        # Small groups are cheap to replicate, so their probes can be split into more buckets.
        fill_ratio = F.least(
            F.greatest(size_in_tiles(~is_probe), F.lit(_MIN_TILE_FRACTION)), F.lit(1)
        )
        num_rows = F.ceil(size_in_tiles(is_probe) / fill_ratio)
        num_cols = F.ceil(size_in_tiles(~is_probe))
        grid_sizes = _aggregate_for_skew_join(
            both_sides, "group", rows=num_rows, cols=num_cols
        ).dropna()
        percent = self.percent
        return (
            both_sides.join(grid_sizes, "group")
            .withColumn("row", bucket_or_replicate(is_probe, "rows"))
            .withColumn("col", bucket_or_replicate(~is_probe, "cols"))
            .select(F.array("group", "row", "col").alias("tile"), "probing", "doc_id")
            .join(sets, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile", "probing")
            .mapInArrow(
                lambda batches: _join_tiles(batches, percent, smaller_only),
                "a long, b long, shared long, union long",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Texts with no words are all kept. Null and duplicate ids are handled as in :class:`JaccardJoin`.
    """
    components = JaccardJoin.of(docs, shingle_size, percent).components()
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    return (
        deduplicate_by_id(docs)
        .join(duplicate_ids, "doc_id", "left_anti")
        .select(docs.columns)
    )


def _aggregate_for_skew_join(
    table: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by ``key``, for joining back to rows that may be skewed on that key.

    Adaptive query execution only splits a skewed partition if both join inputs come directly from
    a shuffle. Deriving the key as an aggregate stops Spark from reusing the groupBy's partitioning.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        table.groupBy(F.col(key).alias("key"))
        .agg(F.min(key).alias(key), *agg_exprs)
        .drop("key")
    )


def _to_singleton_groups(sets: DataFrame) -> DataFrame:
    """Assign each set to its own group, with no previous comparisons recorded."""
    return sets.withColumns(
        {"group": F.col("doc_id"), "tried": F.lit(None).cast("array<long>")}
    )


class TokenSet(NamedTuple):
    """An executor-side shingle set. ``tried`` holds the ids it has already been compared with."""

    doc_id: int
    size: int
    tokens: np.ndarray
    group: int
    tried: frozenset[int]


def hamming_lower_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the Hamming distance of two sorted token sets (the suffix filter).

    A few pivot tokens from ``left`` partition both arrays. Equal tokens fall into corresponding
    partitions, so the bound is the sum of the differences in partition length.
    """
    pivots = np.arange(0, len(left), len(left) // _SUFFIX_PROBES + 1)
    offsets = np.concatenate(
        [[0], right.searchsorted(left[pivots]) - pivots, [len(right) - len(left)]]
    )
    return int(np.abs(offsets[1:] - offsets[:-1]).sum())


class _PrefixIndex:
    """Inverted index over the prefix tokens of a tile's members."""

    def __init__(self, members: Sequence[TokenSet], percent: int) -> None:
        self._members, self._percent = members, percent
        prefixes = [self._prefix(member) for member in members]
        lengths = np.array(list(map(len, prefixes)))
        order = np.argsort(tokens := np.concatenate(prefixes))
        self._tokens = tokens[order]
        self._owners = np.repeat(np.arange(len(members)), lengths)[order]
        self._sizes = np.array([member.size for member in members])[self._owners]
        token_counts = np.array([len(member.tokens) for member in members])
        self._rests = token_counts[self._owners] - concat_ranges(0, lengths)[order]

    def first_link(self, probe: TokenSet, smaller_only: bool) -> tuple[int, ...] | None:
        """Return both group ids and the intersection and union sizes of the first match, if any."""
        for member, probe_suffix, member_suffix in self._candidates(probe):
            if smaller_only and (member.size, member.doc_id) > (
                probe.size,
                probe.doc_id,
            ):
                continue
            if member.doc_id in probe.tried or probe.doc_id in member.tried:
                continue
            total_size = probe.size + member.size
            min_overlap = -(-total_size * self._percent // (100 + self._percent))
            if (
                hamming_lower_bound(probe_suffix, member_suffix)
                > len(probe_suffix) + len(member_suffix) - 2 * min_overlap
            ):
                continue
            overlap = np.count_nonzero(
                member_suffix.take(
                    member_suffix.searchsorted(probe_suffix), mode="clip"
                )
                == probe_suffix
            )
            if overlap >= min_overlap:
                return (
                    *sorted((probe.group, member.group)),
                    overlap,
                    total_size - overlap,
                )
        return None

    def _candidates(
        self, probe: TokenSet
    ) -> Iterator[tuple[TokenSet, np.ndarray, np.ndarray]]:
        """Yield each candidate member once, with both suffixes from the first common token."""
        prefix = self._prefix(probe)
        starts = self._tokens.searchsorted(prefix)
        counts = self._tokens.searchsorted(prefix, side="right") - starts
        postings = concat_ranges(starts, counts)
        positions = np.repeat(np.arange(len(prefix)), counts)
        max_overlap = np.minimum(len(probe.tokens) - positions, self._rests[postings])
        can_match = max_overlap * (100 + self._percent) >= self._percent * (
            probe.size + self._sizes[postings]
        )
        postings = postings[can_match]
        positions = positions[can_match]
        for member_idx, first_hit in zip(
            *np.unique(self._owners[postings], return_index=True)
        ):
            member = self._members[member_idx]
            suffix_length = self._rests[postings[first_hit]]
            yield member, probe.tokens[positions[first_hit] :], member.tokens[
                -suffix_length:
            ]

    def _prefix(self, token_set: TokenSet) -> np.ndarray:
        return token_set.tokens[
            : len(token_set.tokens) - (token_set.size * self._percent + 99) // 100 + 1
        ]


def _join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int, smaller_only: bool
) -> Iterator[pa.RecordBatch]:
    """Index each tile's members, then stream its probes against the index.

    The input must be sorted by tile, with members before probes.
    """

    def iter_edges() -> Iterator[tuple[int, ...] | None]:
        indexed_tile = index = None
        for (tile, is_probe), rows in groupby(
            _iter_tile_rows(batches), key=lambda row: row[:2]
        ):
            if not is_probe:
                indexed_tile, index = tile, _PrefixIndex(
                    [member for *_, member in rows], percent
                )
            elif tile == indexed_tile:
                yield from (index.first_link(probe, smaller_only) for *_, probe in rows)

    for edges in batched(filter(None, iter_edges()), _EDGES_PER_BATCH):
        yield pa.record_batch(
            list(np.array(edges, np.int64).T), ["a", "b", "shared", "union"]
        )


def _iter_tile_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], bool, TokenSet]]:
    for batch in batches:
        for row, tokens in zip(
            batch.drop_columns("tokens").to_pylist(), batch["tokens"]
        ):
            values = tokens.values.to_numpy().copy()
            compared_ids = frozenset(row["tried"] or ())
            token_set = TokenSet(
                row["doc_id"], row["size"], values, row["group"], compared_ids
            )
            yield row["tile"], row["probing"], token_set
