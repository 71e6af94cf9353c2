"""Rank shifts with inconsistent metrics so that they can be reviewed before publication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import seconds_to_hours
from flagfall.functions.numbers import is_finite, round_to_hundredths
from flagfall.operators.joins import lookup_join
from flagfall.operators.numbering import with_row_number
from flagfall.workspace import checkpoint

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
# Lower bound on the spread, so tiny differences in a near-constant ratio do not become outliers.
_MIN_SPREAD = 0.05


def score_shifts(shifts: DataFrame) -> DataFrame:
    """Add an outlier ``score``, its ``main_reason``, and ``score_rank`` within each ``fleet``.

    Each ratio is asinh-transformed and converted to a robust z-score around its fleet's median,
    which is insensitive to outliers. The score is the Euclidean norm of the z-scores; undefined
    ratios contribute zero. Percentiles are computed on values rounded to two decimals, so they are
    exact, deterministic and use little memory regardless of the number of shifts.
    """
    ratios = _ratio_features()
    scaled = checkpoint(
        shifts.withColumns(
            {f"_{n}": F.when(is_finite(r), F.asinh(r)) for n, r in ratios.items()}
        )
    )
    fleet_percentiles = scaled.groupBy("fleet").agg(
        *(
            F.percentile(round_to_hundredths(f"_{n}"), [0.1, 0.5, 0.9]).alias(
                f"_{n}_norm"
            )
            for n in ratios
        )
    )

    def compute_z_score(name: str) -> Column:
        percentiles = F.col(f"_{name}_norm")
        spread = F.greatest(
            (percentiles[2] - percentiles[0]) / _NORMAL_INTERDECILE_RANGE,
            F.lit(_MIN_SPREAD),
        )
        return F.coalesce((F.col(f"_{name}") - percentiles[1]) / spread, F.lit(0.0))

    def build_reason(name: str) -> Column:
        z_score = F.col(f"_{name}")
        label = F.when(z_score > 0, f"high_{name}").when(z_score < 0, f"low_{name}")
        return F.struct(F.abs(z_score).alias("size"), label.alias("label"))

    scored = (
        lookup_join(scaled, fleet_percentiles, ["fleet"])
        .withColumns({f"_{name}": compute_z_score(name) for name in ratios})
        .select(
            *shifts.columns,
            F.sqrt(sum(F.col(f"_{name}") ** 2 for name in ratios)).alias("score"),
            F.greatest(*map(build_reason, ratios))["label"].alias("main_reason"),
        )
    )
    return with_row_number(
        scored, ["fleet"], [F.desc("score"), "first_trip_id"], "score_rank"
    )


def _ratio_features() -> dict[str, Column]:
    trip_hours = seconds_to_hours("trip_seconds")
    return {
        "minutes_per_trip": F.try_divide(F.col("total_hours") * 60, "trips"),
        "speed": F.try_divide("distance", trip_hours),
        "fare_per_mile": F.try_divide("fare", "distance"),
        "fare_per_trip": F.try_divide("fare", "trips"),
        "tip_share": F.try_divide("tip", "fare"),
    }
