"""Primary key validation and upserts for tables without database-enforced constraints."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXAMPLES = 5


class KeyViolation(ValueError):
    """Raised before anything is written when rows would violate a table's primary key."""


def has_null_key(key_cols: Sequence[str]) -> Column:
    """Return whether any key column is null."""
    return F.array_contains(F.array(*map(F.isnull, key_cols)), True)


def require_valid_keys(
    df: DataFrame, key_cols: Sequence[str], existing: DataFrame | None = None
) -> None:
    """Raise if a key in ``df`` contains a null, is duplicated, or is already in ``existing``."""
    keys_df = df.select(*key_cols, F.lit(True).alias("is_new"))
    if existing is not None:
        keys_df = keys_df.unionByName(
            existing.select(*key_cols, F.lit(False).alias("is_new"))
        )
    violation = (
        F.when(has_null_key(key_cols), "null key")
        .when(F.col("new_rows") > 1, "repeated key")
        .when(F.col("all_rows") > 1, "key already present")
    )
    examples = (
        keys_df.groupBy(*key_cols)
        .agg(F.count_if("is_new").alias("new_rows"), F.count("*").alias("all_rows"))
        .where((F.col("new_rows") > 0) & violation.isNotNull())
        .select(
            F.concat_ws(" ", violation, F.struct(*key_cols).cast("string")).alias(
                "example"
            )
        )
        .orderBy("example")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = "; ".join(row.example for row in examples)
        raise KeyViolation(
            f"Rows break the key ({', '.join(key_cols)}), for example: {details}"
        )


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    preserve: Collection[str] = (),
) -> DataFrame:
    """Return ``target`` with the rows of ``source`` upserted. No rows are deleted.

    Nulls in the source overwrite existing values. Columns in ``preserve`` are never updated: they
    keep the target's value and are null in new rows. Both sides must have unique, non-null keys.
    """
    update_cols = [
        name for name in target.columns if name not in key_cols and name not in preserve
    ]
    updates = source.select(*key_cols, F.struct(*update_cols).alias("_update"))
    update = F.col("_update")
    return (
        target.join(updates, list(key_cols), "full")
        .withColumns(
            {
                name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
                for name in update_cols
            }
        )
        .select(*target.columns)
    )
