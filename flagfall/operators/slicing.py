"""Split each key's ordered rows into slices small enough for one task.

A window partitioned by driver sorts all of a driver's trips in one task, and a default licence
number can account for a third of a table. To handle this skew, the ordered operators work on
slices, then shuffle one or two rows per slice to reconcile the boundaries. Boundary placement does
not affect results, except for floating-point rounding caused by a different summation order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName
from flagfall.functions.clock import day_of
from flagfall.operators.joins import lookup_join
from flagfall.workspace import materialize, slice_rows

# A slice ID stores the day in the high bits and the sub-slice index in the low bits.
SLICE = "_slice"
_SUBSLICE_BITS = 32
_MIN_DAY_SENTINEL = -(2**31)

# Spark sorts on a prefix of the first key, so leading with a hash avoids most string comparisons.
SLICE_HASH = "_slice_hash"

_SPLIT_POINTS_PER_SLICE = 2
_SKEWED_DAY_SPLIT_POINTS = 4


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, which starts with a time column.

    Only rows matching ``where`` are included. Passing an expensive filter here rather than applying
    it upstream avoids evaluating it again when sampling for skewed days. If ``file_rows`` maps each
    ``file_name`` to its row count, sampling opens only the files it selects.
    """

    keys: Sequence[str]
    order: Sequence[str]
    where: Column | None = None
    file_rows: Mapping[str, int] | None = None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify one slice."""
        return [SLICE_HASH, *self.keys, SLICE]

    @property
    def within_slice(self) -> WindowSpec:
        """The window partitioned by slice and sorted by ``order``."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def is_first_slice_of_day() -> Column:
    """Return whether this is the key's first slice of the day."""
    return F.col(SLICE) % 2**_SUBSLICE_BITS == 0


def with_slices(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the timeline's slice keys. Slice IDs are non-decreasing along each key's timeline.

    A slice is one calendar day of one key. Skewed days, including those skewed by duplicates of a
    single trip, are split further at randomly sampled rows. All table sizes use this code path.
    """
    day = F.coalesce(
        F.unix_date(day_of(timeline.order[0])), F.lit(_MIN_DAY_SENTINEL)
    ).cast("long")
    rows = _split_skewed_days(
        rows.withColumn(SLICE, F.shiftleft(day, _SUBSLICE_BITS)), timeline
    )
    if timeline.where is not None:
        rows = rows.where(timeline.where)
    return rows.withColumn(SLICE_HASH, F.xxhash64(*timeline.keys, SLICE))


def _split_skewed_days(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Sample a fixed fraction of rows as split points, and split the days that have several.

    Sampling only sets slice boundaries; no rows are dropped. The split points are materialized, so
    later reads and retries produce the same slices. A row's sub-slice index is the number of split
    points at or before it, found by binary search.
    """
    day_keys = [*timeline.keys, SLICE]
    sort_key = F.struct(*timeline.order)
    fraction = min(1.0, _SPLIT_POINTS_PER_SLICE / slice_rows(rows.sparkSession))
    split_points = materialize(
        _sample(rows, [*day_keys, sort_key.alias("_cut")], fraction, timeline.file_rows)
        .groupBy(*day_keys)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        .where(F.size("_cuts") >= _SKEWED_DAY_SPLIT_POINTS)
    )
    if split_points.isEmpty():
        return rows
    max_split_points = split_points.agg(F.max(F.size("_cuts"))).first()[0]
    rows = lookup_join(rows, split_points, day_keys, "left", match_nulls=True)
    rows = rows.withColumn("_piece", F.lit(0))
    for bit in reversed(range(max_split_points.bit_length())):
        candidate = F.col("_piece") + (1 << bit)
        at_or_after_split = F.try_element_at("_cuts", candidate) <= sort_key
        rows = rows.withColumn(
            "_piece", F.when(at_or_after_split, candidate).otherwise(F.col("_piece"))
        )
    return rows.withColumn(SLICE, F.col(SLICE) + F.col("_piece")).drop(
        "_cuts", "_piece"
    )


def _sample(
    rows: DataFrame,
    columns: Sequence[ColumnOrName],
    fraction: float,
    file_rows: Mapping[str, int] | None,
) -> DataFrame:
    """Sample approximately ``fraction`` of the rows and select ``columns``.

    With ``file_rows``, files are chosen by systematic sampling, with a sample point every
    ``1 / fraction`` rows. A file with at least that many rows is sampled as usual. A smaller file
    is opened only if it contains a sample point, and yields about one row.
    """
    if file_rows is None:
        return rows.select(*columns).sample(fraction=fraction, seed=0)
    file_fractions = {
        name: max(fraction, 1 / row_count)
        for (name, row_count), end_offset in zip(
            file_rows.items(), accumulate(file_rows.values())
        )
        if int(end_offset * fraction) > int((end_offset - row_count) * fraction)
    }
    candidate_rows = rows.where(F.col("file_name").isin(list(file_fractions)))
    return candidate_rows.sampleBy("file_name", file_fractions, seed=0).select(*columns)
