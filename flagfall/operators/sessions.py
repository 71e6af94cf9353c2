"""Sessionize each key's rows by inactivity gap.

Rows are shuffled once, by slice, and aggregated into *parts*: partial sessions within one slice.
Only the first and last parts of a slice can belong to a session that crosses a slice boundary, so
only those are grouped by key and merged. No window holds more than one slice, or two parts per
slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName
from flagfall.functions.clock import interval
from flagfall.operators.joins import join_matching_nulls
from flagfall.operators.numbering import with_row_number
from flagfall.operators.sequences import Measure, measure_aggregates, measure_inputs
from flagfall.operators.slicing import (
    SLICE,
    SLICE_HASH,
    Timeline,
    cumulative_frame,
    with_slices,
)
from flagfall.workspace import materialize

_POSITION_COLUMN = "_place"


def earliest(name: str) -> Column:
    """Return the value from the session's first row, for use in a :class:`Measure`."""
    return F.min_by(name, _POSITION_COLUMN)


def latest_known(name: str) -> Column:
    """Return the session's last non-null value, for use in a :class:`Measure`."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col(_POSITION_COLUMN)))


@dataclass(frozen=True)
class BreakRule:
    """A session gap threshold, from the previous row's ``since`` to the current row's ``until``."""

    since: Column
    until: Column
    hours: float

    def opens(self, gap: Column) -> Column:
        """Return whether a row starts a session: its gap is null or at least ``hours``."""
        return F.coalesce(gap >= interval(hours=self.hours), F.lit(True))


@dataclass(frozen=True)
class Sessions:
    """The sessions in ``rows``, with ``measures`` aggregated per session."""

    rows: DataFrame
    timeline: Timeline
    rule: BreakRule
    measures: Mapping[str, Measure]

    def totals(self) -> DataFrame:
        """Return one row per session, with its keys and measures."""
        sessions = self._parts.groupBy(*self._session_keys).agg(
            *measure_aggregates(self.measures)
        )
        return sessions.drop("_inside", "_session")

    def spanning(self, period: Column, **period_aggs: Column) -> DataFrame:
        """Return the :meth:`totals` of sessions with rows in multiple ``periods`` of whole days.

        ``period`` is an expression over the measures of one day's rows, and ``period_aggs`` are
        additional aggregates of the per-period measures. An interior part cannot cross midnight,
        so only the parts at slice boundaries are shuffled.
        """
        boundary_parts = self._stitch(
            self._fold(self._marked).where(F.col("_inside").isNull())
        )
        extra_aggs = [agg.alias(name) for name, agg in period_aggs.items()]
        return (
            boundary_parts.groupBy(*self._session_keys, period.alias("_period"))
            .agg(
                F.min(_POSITION_COLUMN).alias(_POSITION_COLUMN),
                *measure_aggregates(self.measures),
            )
            .groupBy(*self._session_keys)
            .agg(
                F.count("*").alias("periods"),
                *measure_aggregates(self.measures),
                *extra_aggs,
            )
            .where(F.col("periods") > 1)
            .drop("_inside", "_session")
        )

    def rows_with_totals(self) -> DataFrame:
        """Return every row with non-null keys, adding ``opens`` and its session's measures."""

        def aggregate_over(*partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols)
            return F.struct(
                *(m.combine(n).over(window).alias(n) for n, m in self.measures.items())
            )

        boundary_totals = (
            self._parts.where(F.col("_inside").isNull())
            .withColumn("_totals", aggregate_over(*self._session_keys))
            .groupBy(*self.timeline.slice_keys, "_inside")
            .agg(
                F.min_by("opens", "_part").alias("_head_opens"),
                F.min_by("_totals", "_part").alias("_head_totals"),
                F.max_by("_totals", "_part").alias("_tail_totals"),
                F.max("_part").alias("_tail_part"),
            )
        )
        session_totals = (
            F.when(F.col("_part") == 1, F.col("_head_totals"))
            .when(F.col("_part") == F.col("_tail_part"), F.col("_tail_totals"))
            .otherwise(F.col("_totals"))
        )
        starts_session = F.when(
            F.col(_POSITION_COLUMN) == 1, F.col("_head_opens")
        ).otherwise(F.col("opens"))
        passthrough_cols = [
            name for name in self.rows.columns if name not in self.measures
        ]
        return (
            self._marked.withColumn(
                "_totals", aggregate_over(*self.timeline.slice_keys, "_part")
            )
            .join(boundary_totals, self.timeline.slice_keys)
            .withColumns({"opens": starts_session, "_totals": session_totals})
            .select(*passthrough_cols, "opens", "_totals.*")
        )

    def numbered_rows(
        self,
        columns: Sequence[str],
        group_cols: Sequence[str],
        key_order: Sequence[ColumnOrName],
    ) -> DataFrame:
        """Return every row's keys and extra ``columns``, with ``gap``, ``opens`` and ``session_no``.

        Sessions are numbered from 1 within ``group_cols``, a subset of the keys. ``key_order`` sorts
        the remaining keys, and time breaks ties. Rows are sorted, numbered within their slices and
        materialized once; each slice is then offset by the number of preceding sessions.
        """
        slice_keys = self.timeline.slice_keys
        helper_cols = [
            _POSITION_COLUMN,
            "_part",
            "_ends_slice",
            "_since",
            "_until",
            "gap",
            *self.measures,
        ]
        annotated = materialize(
            self._marked.select(*slice_keys, *columns, *helper_cols)
        )
        boundary_rows = annotated.where(
            self.rule.opens(F.col("gap")) | F.col("_ends_slice")
        )
        slice_start = F.struct(SLICE_HASH, SLICE, "_previous_since")
        sessions = (
            self._stitch(self._fold(boundary_rows))
            .groupBy(*self._session_keys)
            .agg(
                F.min(SLICE).alias("_first_slice"),
                earliest("_part").alias("_first_part"),
                F.collect_list(F.when(F.col("_part") == 1, slice_start)).alias(
                    "_heads"
                ),
            )
        )
        slice_offsets = (
            with_row_number(
                sessions,
                group_cols,
                [*key_order, "_first_slice", "_first_part"],
                "_number",
            )
            .select(*self.timeline.keys, "_number", F.inline("_heads"))
            .hint("shuffle_hash")
        )
        boundary_gap = F.when(
            F.col(_POSITION_COLUMN) == 1, F.col("_until") - F.col("_previous_since")
        )
        return (
            join_matching_nulls(annotated, slice_offsets, slice_keys)
            .withColumn("gap", boundary_gap.otherwise(F.col("gap")))
            .withColumn("opens", self.rule.opens(F.col("gap")))
            .withColumn("session_no", F.col("_number") + F.col("_part") - 1)
            .select(*self.timeline.keys, *columns, "gap", "opens", "session_no")
        )

    @property
    def _session_keys(self) -> list[str]:
        return [*self.timeline.keys, "_inside", "_session"]

    @cached_property
    def _parts(self) -> DataFrame:
        return self._stitch(self._fold(self._marked))

    @cached_property
    def _sliced(self) -> DataFrame:
        return with_slices(self.rows, self.timeline)

    @cached_property
    def _marked(self) -> DataFrame:
        """The rows annotated with their position and part in the slice, ignoring earlier slices."""
        window = self.timeline.within_slice
        return (
            self._sliced.withColumns(
                {
                    _POSITION_COLUMN: F.row_number().over(window),
                    "_ends_slice": F.lead(SLICE).over(window).isNull(),
                    "gap": self.rule.until - F.lag(self.rule.since).over(window),
                }
            )
            .withColumn("opens", self.rule.opens(F.col("gap")))
            .withColumn("_part", F.count_if("opens").over(cumulative_frame(window)))
            .withColumns(
                {"_since": self.rule.since, "_until": self.rule.until}
                | measure_inputs(self.measures)
            )
        )

    def _fold(self, annotated: DataFrame) -> DataFrame:
        """Aggregate to one row per part. ``_inside`` is the slice for interior parts, else null."""
        is_boundary = (F.col("_part") == 1) | F.max("_ends_slice")
        return annotated.groupBy(*self.timeline.slice_keys, "_part").agg(
            F.when(~is_boundary, F.col(SLICE)).alias("_inside"),
            F.min_by("_until", _POSITION_COLUMN).alias("_until"),
            F.max_by("_since", _POSITION_COLUMN).alias("_since"),
            *measure_aggregates(self.measures),
        )

    def _stitch(self, parts: DataFrame) -> DataFrame:
        """Assign parts to sessions, continuing across slice boundaries where the rule allows."""
        window = Window.partitionBy(*self.timeline.keys, "_inside").orderBy(
            SLICE, "_part"
        )
        gap = F.col("_until") - F.col("_previous_since")
        return (
            parts.withColumn(_POSITION_COLUMN, F.row_number().over(window))
            .withColumn("_previous_since", F.lag("_since").over(window))
            .withColumn("opens", (F.col("_part") > 1) | self.rule.opens(gap))
            .withColumn("_session", F.count_if("opens").over(cumulative_frame(window)))
        )
