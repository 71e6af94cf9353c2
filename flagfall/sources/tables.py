"""Path-based Parquet tables with declared schemas. Concurrent writers are not supported."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.operators.keys import upsert_rows
from flagfall.sources import files

PartitionValue = date | int | str | None


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with a declared schema, a key and partition columns.

    A ``partitions`` argument always holds values of the first partition column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def create(self) -> None:
        """Create the table if it does not exist.

        Raises if the folder holds unrelated files or a table with a different schema. Every write
        calls this first, so a mistyped path is not overwritten.
        """
        marker_path = f"{self.path}/_schema.txt"
        expected = self.schema.simpleString()
        if not files.exists(self.spark, marker_path):
            prefix = f"{self.partition_by[0]}=" if self.partition_by else "part-"
            if not all(
                name.startswith(prefix)
                for name in files.list_names(self.spark, self.path)
            ):
                raise ValueError(
                    f"{self.path} holds files that are no part of this table"
                )
            files.write_text(self.spark, marker_path, expected)
        elif (actual := files.read_text(self.spark, marker_path)) != expected:
            raise ValueError(
                f"{self.path} holds a table of type {actual}, not {expected}"
            )

    def recreate(self) -> None:
        """Recreate the table with no rows."""
        self.overwrite(empty_dataframe(self.spark, self.schema))

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
        if partitions is None:
            return df
        partition_col = F.col(self.partition_by[0])
        predicate = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return df.where(
            predicate | partition_col.isNull() if None in partitions else predicate
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking their keys."""
        self.create()
        self._writer(df).parquet(self.path, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self.create()
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.parquet(self.path, "overwrite")
        self.create()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate other listed ``partitions``."""
        self.create()
        old_files = {value: self.partition_files(value) for value in partitions}
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite")
        for value, names in old_files.items():
            if names and names == self.partition_files(value):
                empty_df = empty_dataframe(self.spark, self.schema).drop(
                    self.partition_by[0]
                )
                writer = empty_df.write.option("partitionOverwriteMode", "static")
                writer.parquet(
                    self.partition_path(value), "overwrite", list(self.partition_by[1:])
                )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``df``, one per top-level partition folder."""
        return [row[0] for row in df.select(self.partition_by[0]).distinct().collect()]

    def partition_path(self, value: PartitionValue) -> str:
        """Return the folder path for a date or numeric partition value."""
        return f"{self.path}/{self.partition_by[0]}={value}"

    def partition_files(self, value: PartitionValue) -> list[str]:
        """List a partition's data file names. Every write generates new names."""
        return files.list_names(self.spark, self.partition_path(value))

    def typed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        return df.select(*self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self.typed(df).write.partitionBy(*self.partition_by)


class JournaledTable(Table):
    """A table updated by read-modify-write loads, each applied exactly once per load ID.

    Parquet overwrites are not atomic, and an updated table cannot be recomputed from its inputs, so
    each load's result first goes to a write-ahead journal next to the table. If a run fails while
    applying it, the next run completes the load before reading the table.
    """

    def recover(self) -> None:
        """Replay any load that was interrupted after its result had been journaled."""
        for name in files.list_names(self.spark, self._pending):
            staging_path = f"{self._pending}/{name}"
            if files.exists(self.spark, f"{staging_path}/load.json"):
                self._copy_in(staging_path)

    def append(self, df: DataFrame) -> None:
        """Append rows after recovering any interrupted load, whose replay would overwrite them."""
        self.recover()
        super().append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows after recovering any interrupted load."""
        self.recover()
        super().overwrite(df)

    def has_load(self, load_id: str) -> bool:
        """Recover any interrupted load, then return whether ``load_id`` has been committed."""
        self.create()
        self.recover()
        return files.exists(self.spark, self._receipt(load_id))

    def commit(
        self, load_id: str, df: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Journal ``df``, then overwrite its partitions and any listed in ``partitions``.

        An unpartitioned table is overwritten in full.
        """
        staging = files.StagingFolder(self.spark, self._pending)
        try:
            self.typed(df).write.parquet(f"{staging.path}/rows")
        except Exception:
            staging.remove()
            raise
        manifest = {"id": load_id, "partitions": [str(value) for value in partitions]}
        files.write_text(self.spark, f"{staging.path}/load.json", json.dumps(manifest))
        self._copy_in(staging.path)
        staging.remove()

    def upsert(
        self, load_id: str, df: DataFrame, preserve: Collection[str] = ()
    ) -> None:
        """Upsert rows, which must have valid keys, rewriting only the affected partitions."""
        if self.has_load(load_id):
            return
        partitions = self.partitions_of(df) if self.partition_by else None
        self.commit(
            load_id,
            upsert_rows(self.read(partitions), df, self.key, preserve),
            partitions or (),
        )

    @property
    def _journal(self) -> str:
        return f"{self.path.rstrip('/')}_journal"

    @property
    def _pending(self) -> str:
        return f"{self._journal}/pending"

    def _receipt(self, load_id: str) -> str:
        return f"{self._journal}/finished/load-{quote(load_id, safe='')}"

    def _copy_in(self, staging_path: str) -> None:
        manifest = json.loads(files.read_text(self.spark, f"{staging_path}/load.json"))
        if files.exists(self.spark, self._receipt(manifest["id"])):
            return
        df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        if self.partition_by:
            self.replace_partitions(df, manifest["partitions"])
        else:
            super().overwrite(df)
        files.write_text(
            self.spark, self._receipt(manifest["id"]), json.dumps(manifest)
        )
