"""Joins for skewed data, where one key or duplicate group may hold a large share of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.workspace import (
    get_broadcast_threshold,
    estimate_size_bytes,
    materialize,
    choose_num_partitions,
)

_SALT_COLUMN = "_salt"
_SALT_BUCKETS = 16
_COPIES_PER_CHUNK = 100_000
_COPIES_PER_TASK = 5_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Inner or left join a large, possibly skewed ``df`` to a ``lookup`` with few rows per key.

    The lookup is broadcast only if it fits the broadcast threshold. Spark overestimates the size of
    aggregated tables, so one that looks too large is materialized and measured again. If it is
    still too large, the join is salted: a hot key's rows are spread over several tasks, which
    adaptive query execution can split further.
    """
    join_fn = join_matching_nulls if match_nulls else DataFrame.join
    threshold = get_broadcast_threshold(df.sparkSession)
    if estimate_size_bytes(lookup) > threshold:
        lookup = materialize(lookup)
    if estimate_size_bytes(lookup) <= threshold:
        return join_fn(df, F.broadcast(lookup), list(keys), how)
    salted = df.withColumn(_SALT_COLUMN, F.spark_partition_id() % _SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.lit(list(range(_SALT_BUCKETS))))
    )
    return join_fn(salted, replicated_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def with_duplicate_aggregates(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to rows with duplicate ``keys``; rows with unique keys get nulls.

    A window would shuffle every column and put each group in one task. Instead, this aggregates by
    key and joins back the few groups that have duplicates. Key comparison is null-safe.
    """
    duplicate_groups = (
        df.groupBy(*keys)
        .agg(
            *(agg.alias(name) for name, agg in aggs.items()),
            F.count("*").alias("_rows"),
        )
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )
    return lookup_join(
        df, materialize(duplicate_groups), keys, "left", match_nulls=True
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, sizing partitions for the output."""
    df = materialize(df)
    total_rows = df.agg(F.sum(count_col)).first()[0] or 0
    remaining_counts = F.sequence(F.col(count_col), F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    chunk_size = F.least("_left", F.lit(_COPIES_PER_CHUNK)).cast("int")
    return (
        df.withColumn("_left", F.explode(remaining_counts))
        .repartition(
            choose_num_partitions(df.sparkSession, total_rows, _COPIES_PER_TASK),
            *df.columns,
            "_left",
        )
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), chunk_size)))
        .drop("_left", "_copy")
    )
