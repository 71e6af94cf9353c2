"""Data quality checks for the driver and vehicle identifiers used in keys and distinct counts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.activity.sectors import create_sectors_df
from flagfall.operators.joins import lookup_join, union_by_name
from flagfall.workspace import checkpoint

# The width of the identifier columns in older shift tables.
MAX_IDENTIFIER_LENGTH = 20


def profile_identifiers(sector_trips: DataFrame) -> DataFrame:
    """Count null, blank, overlong and distinct values per sector and identifier type.

    ``distinct_folded`` is the count that a database ignoring case and trailing spaces would
    report. Sectors with no trips are included with zero counts.
    """
    value = F.col("value")
    normalized_value = F.translate(F.rtrim(value), ascii_uppercase, ascii_lowercase)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    trips = sector_trips.select("sector", "driver", "vehicle", F.lit(1).alias("rows"))
    zero_counts = create_sectors_df(trips.sparkSession).withColumn("rows", F.lit(0))
    return (
        union_by_name([trips, zero_counts])
        .unpivot(["sector", "rows"], ["driver", "vehicle"], "kind", "value")
        .groupBy("sector", "kind", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("sector", "kind")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(F.trim(value) == "").alias("blank_rows"),
            count_rows_where(F.length(value) > MAX_IDENTIFIER_LENGTH).alias(
                "overlong_rows"
            ),
            F.count(value).alias("distinct_exact"),
            F.count_distinct(normalized_value).alias("distinct_folded"),
        )
    )


def find_frequent_drivers(sector_trips: DataFrame, min_percent: float) -> DataFrame:
    """Find driver ids with at least ``min_percent`` of their sector's trips, ignoring null ids.

    The counts are exact. Map-side aggregation shuffles each id once per task, so a sketch would
    save little, and hot keys are the cheapest to count.
    """
    driver_counts = checkpoint(
        sector_trips.where(F.col("driver").isNotNull())
        .groupBy("sector", "driver")
        .agg(F.count("*").alias("estimated_trips"))
    )
    sector_totals = driver_counts.groupBy("sector").agg(
        F.sum("estimated_trips").alias("sector_trips")
    )
    return lookup_join(driver_counts, sector_totals, ["sector"]).where(
        F.col("estimated_trips") * 100 >= F.col("sector_trips") * min_percent
    )
