"""Corpus table readers and the document cleaning helpers shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the document texts with their language and source."""
        return self._read("documents", DOCUMENTS_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: 1 for good ``quality``, 1 for ``toxic``."""
        return self._read("labels", LABELS_SCHEMA)

    def pages(self) -> DataFrame:
        """Read the raw web pages."""
        return self._read("pages", PAGES_SCHEMA)

    def embeddings(self) -> DataFrame:
        """Read each ``vec_id`` and its ``embedding``, preserving the stored precision."""
        df = self.spark.read.parquet(f"{self.folder}/embeddings.parquet")
        return df.select(F.col("vec_id").cast("long"), "embedding")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the row that sorts first per id.

    The id column alone is checked first, so a table with unique ids avoids a full-row shuffle.
    """
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().where(F.col("count") > 1).count() == 0:
        return df
    return df.groupBy(id_col).agg(F.min(F.struct("*")).alias("row")).select("row.*")
