"""Time interval operations implemented with sweep-line algorithms instead of range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import at_hour, day_of, interval_to_seconds, interval
from flagfall.operators.sequences import Measure, with_running_aggregates
from flagfall.operators.slicing import (
    SLICE,
    Timeline,
    preceding_frame,
    cumulative_frame,
    with_slices,
)
from flagfall.workspace import checkpoint


def with_previous_max_end(
    df: DataFrame,
    timeline: Timeline,
    end_col: str,
    output_col: str,
    tie_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add ``output_col``, the maximum ``end_col`` of all preceding intervals with the same key."""
    measures = {output_col: Measure(F.max, end_col)}
    return with_running_aggregates(
        df, timeline, measures, include_current=False, fold_ties=tie_aggs
    )


def uncovered_seconds(
    previous_max_end_col: str, start_col: str, end_col: str
) -> Column:
    """Return the seconds not covered by earlier intervals. These sum to the length of the union."""
    return interval_to_seconds(
        F.col(end_col) - F.least(F.greatest(start_col, previous_max_end_col), end_col)
    )


def merge_intervals(
    df: DataFrame,
    timeline: Timeline,
    end_col: str,
    gap_hours: float,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are less than ``gap_hours`` apart, summing ``sum_cols``.

    Intervals are merged within each slice first. The results start at least ``gap_hours`` apart,
    so the second merge, over the whole key, processes only a few rows per day.
    """
    if gap_hours <= 0:
        raise ValueError("gap_hours must be positive")
    start_col = timeline.order[0]

    def merge(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start_col)
        gap = F.col(start_col) - F.max(end_col).over(preceding_frame(window))
        starts_group = F.coalesce(gap >= interval(hours=gap_hours), F.lit(True))
        return (
            intervals.withColumn("_opens", starts_group)
            .withColumn("_run", F.count_if("_opens").over(window))
            .groupBy(*keys, "_run")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            .drop("_run")
        )

    return merge(merge(with_slices(df, timeline), timeline.slice_keys), timeline.keys)


def compute_peak_concurrency(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each key's ``intervals`` count, earliest start, latest end and ``peak`` concurrency.

    Intervals are half-open, ``[start, end)``, and must have a positive length.
    """
    timeline = Timeline(keys, ["_time", "_step"])
    events = with_slices(
        df.select(*keys, _boundary_events(start_col, 1, end_col, -1)), timeline
    )
    slice_stats = (
        events.withColumn(
            "_open", F.sum("_step").over(cumulative_frame(timeline.within_slice))
        )
        .groupBy(*timeline.slice_keys)
        .agg(
            F.count_if(F.col("_step") == 1).alias("intervals"),
            F.min("_time").alias(start_col),
            F.max("_time").alias(end_col),
            F.sum("_step").alias("_net"),
            F.max("_open").alias("_rise"),
        )
    )
    active_at_slice_start = F.sum("_net").over(
        preceding_frame(Window.partitionBy(*keys).orderBy(SLICE))
    )
    return (
        slice_stats.withColumn(
            "peak", F.coalesce(active_at_slice_start, F.lit(0)) + F.col("_rise")
        )
        .groupBy(*keys)
        .agg(
            F.sum("intervals").alias("intervals"),
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.max("peak").alias("peak"),
        )
    )


def count_events_within(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Return the distinct ``intervals`` that contain events, with ``events`` and ``first_event``.

    Both bounds are inclusive. The count is the key's events at or after the start, minus those
    after the end. Both come from one backward sweep, whose cost does not depend on how many
    intervals overlap.
    """
    event_counts = events.groupBy(*keys, F.col(time_col).alias("_time")).agg(
        F.lit(0).alias("_step"), F.count("*").alias("_events")
    )
    endpoints = intervals.select("*", _boundary_events(start_col, -1, end_col, 1))
    tie_breakers = [name for name in intervals.columns if name not in keys]
    running_totals = with_running_aggregates(
        checkpoint(endpoints.unionByName(event_counts, allowMissingColumns=True)),
        Timeline(keys, ["_time", "_step", *tie_breakers]),
        {
            "_later": Measure(F.sum, F.coalesce("_events", F.lit(0))),
            "_next": Measure(F.min, F.when(F.col("_step") == 0, F.col("_time"))),
        },
        backwards=True,
    )
    return (
        running_totals.where(F.col("_step") != 0)
        .groupBy(*intervals.columns)
        .agg(
            F.sum(-F.col("_step") * F.col("_later")).alias("events"),
            F.min("_next").alias("first_event"),
        )
        .where(F.col("events") > 0)
    )


def split_by_hour(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return one row per clock hour an interval overlaps, with ``hour_start`` and ``seconds``.

    Days are exploded before hours, so a drop-off time that is wrong by years does not create a
    huge array.
    """
    day, hour = F.col("_day"), F.col("hour_start")
    first_hour = F.when(day == day_of(start_col), F.hour(start_col)).otherwise(0)
    last_hour = F.when(day == day_of(end_col), F.hour(end_col)).otherwise(23)
    overlap = F.least(end_col, hour + interval(hours=1)) - F.greatest(start_col, hour)
    return (
        df.where(F.col(end_col) > F.col(start_col))
        .withColumn("_day", F.explode(F.sequence(day_of(start_col), day_of(end_col))))
        .withColumn("_hour", F.explode(F.sequence(first_hour, last_hour)))
        .withColumn("hour_start", at_hour("_day", "_hour"))
        .where(hour < F.col(end_col))
        .withColumn("seconds", interval_to_seconds(overlap))
        .drop("_day", "_hour")
    )


def _boundary_events(
    start_col: str, start_step: int, end_col: str, end_step: int
) -> Column:
    """Explode each interval into a start row and an end row, with ``_time`` and ``_step``."""
    return F.inline(
        F.array(
            F.struct(F.col(start_col).alias("_time"), F.lit(start_step).alias("_step")),
            F.struct(F.col(end_col).alias("_time"), F.lit(end_step).alias("_step")),
        )
    )
