"""Row numbers and ranks within groups that are too large for one task, such as a month."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName
from flagfall.operators.joins import lookup_join, with_duplicate_aggregates
from flagfall.operators.slicing import cumulative_frame
from flagfall.workspace import checkpoint

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_ROW_INDEX_BITS = 33


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    *,
    size: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number per group, and optionally a group ``size`` column.

    Rows are range-partitioned evenly, then sorted and numbered within each partition. Row counts
    per partition and group give each partition its offset. Range boundaries come from a sample, so
    the partitions are checkpointed: counting and numbering must see the same ones, even on retry.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    running_count = F.sum("_rows").over(
        cumulative_frame(group_window.orderBy("_range"))
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *group_cols,
            "_range",
            (running_count - F.col("_last_row")).alias("_offset"),
            *([F.sum("_rows").over(group_window).alias(size)] if size else []),
        )
    )
    return (
        lookup_join(partitioned, offsets, [*group_cols, "_range"], match_nulls=True)
        .withColumn(output_col, F.col("_row") + F.col("_offset"))
        .drop("_range", "_row", "_offset")
    )


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, using a two-level merge.

    A plain sort and limit sends the top rows of every partition to a single task. Here each task's
    fan-in is limited to about the square root of the partition count.
    """
    num_merge_partitions = math.isqrt(df.rdd.getNumPartitions()) or 1
    return (
        df.sortWithinPartitions(*order_by)
        .where(F.monotonically_increasing_id() % 2**_ROW_INDEX_BITS < n)
        .repartition(num_merge_partitions, *df.columns)
        .orderBy(*order_by)
        .limit(n)
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the group's rows with a higher ``score_col``."""
    numbered = with_row_number(df, group_cols, [F.desc(score_col), *id_cols], "_place")
    return (
        with_duplicate_aggregates(
            numbered, [*group_cols, score_col], {"_shared_place": F.min("_place")}
        )
        .withColumn(output_col, F.coalesce("_shared_place", "_place"))
        .drop("_place", "_shared_place")
    )
