"""Estimate the rest threshold from the data instead of assuming four hours."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flagfall.functions.clock import interval_to_hours, interval
from flagfall.schemas import DOUBLE, LONG, TEXT, make_schema
from flagfall.shifts.building import REST_HOURS
from flagfall.workspace import checkpoint

MAX_UPDATES = 100

_THRESHOLD_SCHEMA = make_schema(
    fleet=TEXT, threshold_hours=DOUBLE, short_gaps=LONG, long_gaps=LONG
)


@dataclass
class _Split:
    fleet: str
    threshold_hours: float
    short_gaps: int | None = None
    long_gaps: int | None = None


def learn_thresholds(gaps: DataFrame, max_updates: int = MAX_UPDATES) -> DataFrame:
    """Find each fleet's threshold in hours between short and long gaps, using log-scale 2-means.

    Starting at four hours, the threshold is updated to the geometric midpoint of the two clusters'
    geometric means until the assignments converge or a cluster is empty. Equal gaps are
    pre-aggregated, and each update is a single aggregation that returns one row per fleet.
    """
    gap_counts = checkpoint(
        gaps.where(F.col("gap") > interval())
        .groupBy("fleet", "gap")
        .count()
        .select("fleet", interval_to_hours("gap").alias("hours"), "count")
    )
    splits: dict[str, _Split] = {}
    for iteration in range(max_updates + 1):
        updated = False
        for totals in _collect_cluster_totals(gap_counts, splits):
            split = splits.setdefault(totals.fleet, _Split(totals.fleet, REST_HOURS))
            converged = totals.short == split.short_gaps or not (
                totals.short and totals.long
            )
            split.short_gaps, split.long_gaps = totals.short, totals.long
            if not converged and iteration < max_updates:
                log_midpoint = (
                    totals.short_logs / totals.short + totals.long_logs / totals.long
                ) / 2
                split.threshold_hours, updated = math.exp(log_midpoint), True
        if not updated:
            break
    return gaps.sparkSession.createDataFrame(
        list(map(astuple, splits.values())), _THRESHOLD_SCHEMA
    )


def _collect_cluster_totals(
    gap_counts: DataFrame, splits: dict[str, _Split]
) -> list[Row]:
    thresholds = [
        F.when(F.col("fleet") == s.fleet, s.threshold_hours) for s in splits.values()
    ]
    is_short = F.col("hours") < F.coalesce(*thresholds, F.lit(REST_HOURS))
    agg_exprs = []
    for name, in_cluster in (("short", is_short), ("long", ~is_short)):
        count = F.when(in_cluster, F.col("count")).otherwise(0)
        agg_exprs += [
            F.sum(count).alias(name),
            F.sum(count * F.log("hours")).alias(f"{name}_logs"),
        ]
    return gap_counts.groupBy("fleet").agg(*agg_exprs).collect()
