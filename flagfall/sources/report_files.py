"""CSV I/O for the monthly report: read historical files and publish the current report."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import schemas
from flagfall.functions.file_names import percent_decode
from flagfall.operators.joins import with_duplicate_aggregates
from flagfall.operators.numbering import with_row_number
from flagfall.schemas import INDICATOR_KEY, INDICATORS
from flagfall.sources import files
from flagfall.sources.tables import empty_dataframe
from flagfall.workspace import new_temp_path

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MISSING_VALUES = ["", "NA"]
_MAX_KEY_LENGTHS = {"month_year": 7, "license_class": 30}
_NUMBER_PATTERNS = {
    schemas.INT: r"^-?[0-9]+\z",
    schemas.TENTHS: r"^-?[0-9]+(\.[0-9])?\z",
}


def read_report_lines(
    spark: SparkSession, folder: str, name_contains: str
) -> DataFrame:
    """Read lines from files whose name contains ``name_contains``, numbered from 1 per file.

    Spark skips hidden files such as ``_old.csv``, so those are read from a temporary copy.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of report files at {folder}")
    names = [
        name
        for name in files.list_names(spark, folder, hidden=True)
        if name_contains in name
    ]
    if not names:
        return empty_dataframe(spark, schemas.HISTORY_LINES)
    paths = [
        files.escape_glob_path(folder, name)
        for name in names
        if not files.is_hidden(name)
    ]
    original_names = {
        f"{uuid4().hex}{name}": name for name in names if files.is_hidden(name)
    }
    for temp_name, name in original_names.items():
        staging_path = new_temp_path(spark, "copy")
        files.copy(spark, f"{folder}/{name}", f"{staging_path}/{temp_name}")
        paths.append(files.escape_glob_path(staging_path, temp_name))
    lines = spark.read.text(paths).select(
        percent_decode(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line_text"),
    )
    numbered = with_row_number(
        lines, ["file_name"], ["block", "place_in_block"], "line_no"
    )
    return numbered.replace(original_names, subset="file_name").select(
        *schemas.HISTORY_LINES.names
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed report columns, with a ``reason`` for rejected lines.

    Among valid lines with a duplicate key, all but the first by file name and line are rejected.
    """
    text_schema = schemas.make_schema(
        **dict.fromkeys([*INDICATORS.names, "unsplit"], schemas.TEXT)
    )
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "unsplit"}
    position = F.struct("file_name", "line_no")
    parsed = (
        lines.where(F.col("line_no") > 1)
        .withColumn(
            "fields", F.from_csv("line_text", text_schema.simpleString(), options)
        )
        .select(
            *schemas.HISTORY_LINES.names,
            _rejection_reason().alias("reason"),
            *(
                _nullable_field(c.name).try_cast(c.dataType).alias(c.name)
                for c in INDICATORS
            ),
        )
    )
    with_first = with_duplicate_aggregates(
        parsed, [*INDICATOR_KEY, "reason"], {"first": F.min(position)}
    )
    duplicate_reason = F.when(F.col("first") < position, "repeated_key")
    return with_first.withColumn("reason", F.coalesce("reason", duplicate_reason)).drop(
        "first"
    )


def publish_report(report: DataFrame, path: str) -> None:
    """Write the report as a single sorted CSV file, replacing the old one only when complete.

    A single task is enough: the report has one row per month and licence class at any trip volume.
    """
    spark = report.sparkSession
    sorted_df = (
        report.select(*INDICATORS.names)
        .repartition(1)
        .sortWithinPartitions(*INDICATOR_KEY)
    )
    with files.staging_folder(spark, path.rpartition("/")[0] or ".") as staging_path:
        sorted_df.write.options(header=True, **_CSV_OPTIONS).csv(
            f"{staging_path}/report"
        )
        (part_file,) = files.list_names(spark, f"{staging_path}/report")
        files.commit_file(spark, f"{staging_path}/report/{part_file}", path)


def read_published_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report, adding each record's 1-based position as ``row_no``.

    Spark never splits a multi-line CSV file, so its row IDs are consecutive. It reads empty strings
    as null, so they are restored in the non-nullable key columns.
    """
    options = {
        **_CSV_OPTIONS,
        "header": True,
        "multiLine": True,
        "enforceSchema": False,
    }
    records = (
        spark.read.schema(INDICATORS).options(mode="FAILFAST", **options).csv(path)
    )
    row_no = F.monotonically_increasing_id() + 1
    return records.fillna("", list(INDICATOR_KEY)).select(row_no.alias("row_no"), "*")


def _nullable_field(name: str) -> Column:
    value = F.col("fields")[name]
    return F.when(~value.isin(_MISSING_VALUES), value)


def _rejection_reason() -> Column:
    reason = F.when(F.col("line_text") == "", "blank_line")
    reason = reason.when(F.col("fields.unsplit").isNotNull(), "wrong_field_count")
    for field in INDICATORS:
        value = _nullable_field(field.name)
        if field.name in _MAX_KEY_LENGTHS:
            reason = reason.when(value.isNull(), f"missing_{field.name}")
            is_invalid = F.length(value) > _MAX_KEY_LENGTHS[field.name]
        else:
            can_cast = value.try_cast(field.dataType).isNotNull()
            is_invalid = value.isNotNull() & ~(
                value.rlike(_NUMBER_PATTERNS[field.dataType]) & can_cast
            )
        reason = reason.when(is_invalid, f"bad_{field.name}")
    return reason
