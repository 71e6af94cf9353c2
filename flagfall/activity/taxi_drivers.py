"""Stratified sampling and lease pool detection for taxi drivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import DEFAULT_HACK, Fleet
from flagfall.functions.clock import day_of
from flagfall.operators.components import connected_components
from flagfall.operators.joins import lookup_join
from flagfall.operators.numbering import with_row_number

REGULAR_DRIVER_MIN_DAYS = 20


def sample_drivers(trips: DataFrame, sampling_interval: int, seed: int) -> DataFrame:
    """Sample one in ``sampling_interval`` drivers per fleet and stratum (occasional or regular).

    Sample sizes are rounded up. Drivers are ranked by a seeded hash of their licence number, so
    selection within a stratum is independent of trip count, and the same seed gives the same
    sample regardless of row order.
    """
    stratum = F.when(
        F.col("days_worked") >= REGULAR_DRIVER_MIN_DAYS, "regular"
    ).otherwise("occasional")
    candidates = (
        trips.where(~F.col("hack").isin(DEFAULT_HACK, "") & F.col("pudt").isNotNull())
        .groupBy("fleet", "hack")
        .agg(F.count_distinct(day_of("pudt")).cast("int").alias("days_worked"))
        .withColumns(
            {"stratum": stratum, "lot": F.xxhash64(F.lit(seed), "fleet", "hack")}
        )
    )
    return (
        with_row_number(
            candidates,
            ["fleet", "stratum"],
            ["lot", "hack"],
            "place",
            size="stratum_size",
        )
        .where((F.col("place") - 1) * sampling_interval < F.col("stratum_size"))
        .select("fleet", "hack", "stratum", "days_worked", "stratum_size")
    )


def find_lease_pools(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Assign each driver to a lease pool, a connected component of the driver-vehicle graph.

    Empty and default identifiers are placeholders, so they do not create edges.
    """
    hack = F.col("hack")
    vehicle = F.col(fleet.vehicle)
    edges = trips.where(
        ~hack.isin(DEFAULT_HACK, "") & ~vehicle.isin(fleet.default_vehicle, "")
    ).select(
        F.concat(F.lit("h"), hack).alias("a"), F.concat(F.lit("c"), vehicle).alias("b")
    )
    members = connected_components(edges).select(
        "component",
        F.when(F.col("node").startswith("h"), F.substr("node", F.lit(2))).alias("hack"),
    )
    pool_stats = members.groupBy("component").agg(
        F.min(hack).alias("pool_id"),
        F.count(hack).alias("pool_drivers"),
        F.count_if(hack.isNull()).alias("pool_vehicles"),
    )
    return lookup_join(members.where(hack.isNotNull()), pool_stats, ["component"]).drop(
        "component"
    )
