"""Mix overlapping sources to target weights using minimum-cost flow.

Documents are aggregated by *source combination*, the set of sources they belong to. Words are then
allocated from combinations to source quotas, at a cost that is quadratic in how often a combination
is repeated. This avoids oversampling a document that is in two sources while others go unused.
Finally, each allocation is filled by seeded sampling of whole documents.
"""

import math
from collections import Counter, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import to_list_array
from flagfall.llm.corpus import deduplicate_by_id, sanitize_text
from flagfall.workspace import materialize

Source = str | None
SourceCombination = tuple[Source, ...]

MAX_REPEATS = 3

_COST_STEPS_PER_REPEAT = 16
_MIN_DRAWS_PER_BUCKET = 128
_MAX_BUCKET_SIZE = 50_000


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


@dataclass(frozen=True)
class Supply:
    """Materialized ``documents`` to mix, with word and document counts per source combination."""

    documents: DataFrame
    sizes: dict[SourceCombination, int]
    counts: dict[SourceCombination, int]

    @classmethod
    def of(
        cls, docs: DataFrame, sources: Column, size: Column, max_patterns: int = 100_000
    ) -> "Supply":
        """Compute totals for ``docs`` from each document's ``sources`` array and ``size``.

        Null is a valid source, a null array means no sources, and a null size counts as 0. Rows
        with a null id are dropped and the rest are deduplicated by id. The flow is solved on the
        driver, so more than ``max_patterns`` distinct source combinations raise ``ValueError``.
        """
        combination = F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))
        doc_sizes = docs.select(
            F.col("doc_id").cast("long"),
            F.greatest(size, F.lit(0)).cast("long").alias("size"),
            combination.alias("sources"),
        )
        documents = deduplicate_by_id(materialize(doc_sizes))
        totals = documents.groupBy("sources").agg(F.sum("size"), F.count("*"))
        rows = totals.take(max_patterns + 1)
        if len(rows) > max_patterns:
            raise ValueError(
                f"The documents have over {max_patterns} different sets of sources"
            )
        rows.sort(key=lambda row: list(map(source_order, row.sources)))
        sizes = {tuple(source_names): num_words for source_names, num_words, _ in rows}
        return cls(
            documents,
            sizes,
            {tuple(source_names): count for source_names, _, count in rows},
        )

    def source_sizes(self) -> dict[Source, int]:
        """Return the word count per source, sorted by :func:`source_order`.

        A document with multiple sources counts towards each of them.
        """
        totals: Counter[Source] = Counter()
        for combination, size in self.sizes.items():
            totals.update(dict.fromkeys(combination, size))
        return {source: totals[source] for source in sorted(totals, key=source_order)}


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_repeats: int = MAX_REPEATS,
) -> dict[Source, float]:
    """Allocate ``total_words`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess is redistributed to the other sources. A source with no weight gets a target of 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total_words)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def mix_sources(
    supply: Supply,
    targets: Mapping[Source, float],
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that each source approaches its target.

    Returns ``doc_id``, ``size``, ``sources``, ``draws`` (the copies sampled for each source) and
    ``copies`` (their sum, at most ``max_repeats``). Copy counts within a source combination differ
    by at most one, and documents with no words or no sources are never sampled. The result is
    deterministic for a given seed, regardless of partitioning. If overlapping sources cannot meet
    all targets, as many words as possible are sampled. Other document columns are not read.
    """
    spark = supply.documents.sparkSession
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_min_cost_flow(supply.sizes, quotas, max_repeats)
    plan = spark.createDataFrame(
        [
            (
                list(combination),
                flows[combination],
                size,
                _compute_num_buckets(supply, combination, flows[combination]),
            )
            for combination, size in supply.sizes.items()
        ],
        "sources array<string>, flows array<long>, pattern_size long, lots long",
    )
    return (
        supply.documents.join(F.broadcast(plan), "sources")
        .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("lot", F.pmod("order", "lots"))
        .groupBy("sources", "lot")
        .applyInArrow(
            _sample_bucket,
            "doc_id long, size long, sources array<string>, draws array<long>",
        )
        .withColumn(
            "copies",
            F.aggregate("draws", F.lit(0).cast("long"), lambda acc, x: acc + x),
        )
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count in ``mix``. Copies keep the original id."""
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    sampled = unique_docs.join(
        mix.where(F.col("copies") > 0).select("doc_id", "copies"), "doc_id"
    )
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def solve_min_cost_flow(
    sizes: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[SourceCombination, list[int]]:
    """Return the min-cost max-flow: the words each combination allocates to each of its sources.

    The convex cost is approximated by parallel arcs of increasing cost, each with a capacity of
    1/16 of a repeat. All other arcs have zero cost, so a path's cost is that of its first arc.
    Successive shortest paths therefore reduces to augmenting from these arcs in cost order.
    """
    network = _ResidualNetwork(quotas)
    for step in range(max_repeats * _COST_STEPS_PER_REPEAT):
        for combination, size in sizes.items():
            start, stop = (size * s // _COST_STEPS_PER_REPEAT for s in (step, step + 1))
            network.push(combination, stop - start)
    return {
        combination: [network.flow(combination, source) for source in combination]
        for combination in sizes
    }


class _ResidualNetwork:
    """The residual network between source combinations and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self._room = dict(quotas)
        self._inflows: dict[Source, Counter[SourceCombination]] = {
            source: Counter() for source in quotas
        }
        self._usable = set(quotas)

    def flow(self, combination: SourceCombination, source: Source) -> int:
        return self._inflows[source][combination] if source in self._inflows else 0

    def push(self, combination: SourceCombination, num_words: int) -> None:
        """Push up to ``num_words`` of flow, rerouting other combinations to free up capacity."""
        while num_words and (path := self._path_from(combination)):
            reverse_arcs = [
                (supplier, prev_source)
                for (_, prev_source), (supplier, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            bottleneck = min(
                num_words,
                self._room[last_source],
                *(self.flow(*arc) for arc in reverse_arcs),
            )
            for supplier, source in path:
                self._inflows[source][supplier] += bottleneck
            for supplier, source in reverse_arcs:
                self._inflows[source][supplier] -= bottleneck
            self._room[last_source] -= bottleneck
            num_words -= bottleneck

    def _path_from(
        self, combination: SourceCombination
    ) -> list[tuple[SourceCombination, Source]]:
        """Return the forward arcs of an augmenting path to a source with remaining quota.

        If there is none, the visited sources are pruned, since they can never be on such a path.
        """
        paths = {
            source: [(combination, source)]
            for source in combination
            if source in self._usable
        }
        queue = deque(sorted(paths, key=self._room.get, reverse=True))
        while queue:
            source = queue.popleft()
            if self._room[source] > 0:
                return paths[source]
            for supplier in +self._inflows[source]:
                for next_source in supplier:
                    if next_source in self._usable and next_source not in paths:
                        paths[next_source] = [*paths[source], (supplier, next_source)]
                        queue.append(next_source)
        self._usable -= paths.keys()
        return []


def _compute_num_buckets(
    supply: Supply, combination: SourceCombination, flows: Sequence[int]
) -> int:
    """Return the number of independently sampled hash buckets for a combination's documents.

    Smaller buckets spread a large source over more tasks, but each bucket must contribute enough
    documents to a source that long documents can still fit.
    """
    count = supply.counts[combination]
    size = supply.sizes[combination]
    min_sampled_docs = count * min([size, *filter(None, flows)]) // max(size, 1)
    return max(
        min_sampled_docs // _MIN_DRAWS_PER_BUCKET, math.ceil(count / _MAX_BUCKET_SIZE)
    )


def _sample_bucket(lot: pa.Table) -> pa.Table:
    """Sample one bucket's documents to fill its proportional share of the combination's flows.

    Sources take turns sampling without replacement from a shared pool, reset only when exhausted.
    """
    lot = lot.sort_by([("order", "ascending"), ("doc_id", "ascending")])
    sizes = lot["size"].to_numpy()
    flows = lot["flows"][0].as_py()
    bucket_fraction = Fraction(int(sizes.sum()), lot["pattern_size"][0].as_py() or 1)
    sample_counts = np.zeros((len(lot), len(flows)), np.int64)
    pool = nonempty_indices = np.flatnonzero(sizes)
    sampled_words = 0
    for source_idx, cumulative_flow in enumerate(accumulate(flows)):
        target_words = math.floor(cumulative_flow * bucket_fraction)
        while sampled_words < target_words:
            selected = _approximate_subset_sum(
                sizes[pool], target_words - sampled_words
            )
            sample_counts[pool[selected], source_idx] += 1
            sampled_words += int(sizes[pool[selected]].sum())
            pool = pool[~selected]
            if len(pool):
                break
            pool = nonempty_indices
    draws = to_list_array(sample_counts.ravel(), np.arange(len(lot) + 1) * len(flows))
    return lot.select(["doc_id", "size", "sources"]).append_column("draws", draws)


def _approximate_subset_sum(sizes: np.ndarray, target: int) -> np.ndarray:
    """Return a mask selecting sizes that sum to approximately ``target``.

    Tries first-fit inclusion from the front and exclusion from the back, and keeps the closer one.
    """
    under_mask = _first_fit(sizes.tolist(), target)
    over_mask = ~_first_fit(sizes[::-1].tolist(), int(sizes.sum()) - target)[::-1]
    return min(
        under_mask, over_mask, key=lambda mask: abs(int(sizes[mask].sum()) - target)
    )


def _first_fit(sizes: Sequence[int], capacity: int) -> np.ndarray:
    selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= capacity:
            selected[i], capacity = True, capacity - size
    return selected
