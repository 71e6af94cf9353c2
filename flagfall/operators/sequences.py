"""``lag``, ``lead`` and running aggregates over timelines of any length."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName, as_column
from flagfall.operators.slicing import (
    SLICE,
    SLICE_HASH,
    Timeline,
    preceding_frame,
    cumulative_frame,
    with_slices,
)


class Measure(NamedTuple):
    """An aggregate of ``value`` that also merges its own partial results, like sum or max."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def measure_inputs(measures: Mapping[str, Measure]) -> dict[str, Column]:
    """Map each measure's name to its input column."""
    return {name: as_column(measure.value) for name, measure in measures.items()}


def measure_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return each measure's aggregate expression over the column of the same name."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]


def with_neighbours(rows: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` structs with ``columns`` from the key's adjacent rows.

    Only the first and last rows of a slice can have a neighbour in another slice, so only those
    are shuffled again.
    """
    sliced = with_slices(rows, timeline).withColumn("_own", F.struct(*columns))
    sliced = sliced.withColumns(
        {
            "previous": F.lag("_own").over(timeline.within_slice),
            "next": F.lead("_own").over(timeline.within_slice),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    boundary_window = Window.partitionBy(*timeline.keys).orderBy(
        SLICE, F.col("previous").isNotNull()
    )
    boundary_rows = sliced.where(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag("_own").over(boundary_window)),
            "next": F.coalesce("next", F.lead("_own").over(boundary_window)),
        }
    )
    return (
        sliced.where(~is_boundary)
        .unionByName(boundary_rows)
        .drop(SLICE, SLICE_HASH, "_own")
    )


def with_running_aggregates(
    rows: DataFrame,
    timeline: Timeline,
    measures: Mapping[str, Measure],
    *,
    include_current: bool = True,
    backwards: bool = False,
    fold_ties: Sequence[Column] = (),
) -> DataFrame:
    """Add a running aggregate per key for each measure, in reverse order if ``backwards``.

    A carry-in row that aggregates all preceding slices is prepended to each slice. ``rows`` is read
    twice, so checkpoint it first if it is expensive to compute.

    Rows that tie on all sort columns cannot be split across slices. If there may be many, pass
    ``fold_ties``, the aggregates that collapse them into one row. The measures must have the same
    meaning on that row. The input is then read only once.
    """
    direction = F.desc if backwards else F.asc
    sliced, tie_agg_cols = with_slices(rows, timeline), []
    if fold_ties:
        sliced = sliced.groupBy(*timeline.slice_keys, *timeline.order).agg(*fold_ties)
        tie_agg_cols = [
            name for name in sliced.columns[-len(fold_ties) :] if name not in measures
        ]

    # Keep the tie aggregates here too: Spark reuses a shuffle only if both branches need the same
    # columns.
    preceding_slices = preceding_frame(
        Window.partitionBy(*timeline.keys).orderBy(direction(SLICE))
    )
    carry_in_rows = (
        sliced.withColumns(measure_inputs(measures))
        .groupBy(*timeline.slice_keys)
        .agg(
            *measure_aggregates(measures),
            *(F.first(name).alias(name) for name in tie_agg_cols),
        )
        .withColumns(
            {
                name: m.combine(name).over(preceding_slices)
                for name, m in measures.items()
            }
        )
        .withColumn("_is_row", F.lit(False))
    )

    slice_window = Window.partitionBy(*timeline.slice_keys).orderBy(
        "_is_row", *map(direction, timeline.order)
    )
    frame = (
        cumulative_frame(slice_window)
        if include_current
        else preceding_frame(slice_window)
    )
    return (
        sliced.withColumns({"_is_row": F.lit(True), **measure_inputs(measures)})
        .unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {name: m.combine(name).over(frame) for name, m in measures.items()}
        )
        .where("_is_row")
        .drop(SLICE, SLICE_HASH, "_is_row")
    )
