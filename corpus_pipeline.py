"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input columns. Each result is materialized to shared storage,
so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.corpus import Corpus
from flagfall.llm.jaccard_join import drop_near_duplicates
from flagfall.llm.mixing import apply_mix
from flagfall.llm.packing import pack_pieces
from flagfall.llm.personal_data import redact_personal_data
from flagfall.llm.queries import mix_by_source, tokenized_pieces, train_toxicity
from flagfall.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus's labelled texts.

    Null and empty texts are kept. Nothing is dropped if the labels contain no toxic examples.
    """
    corpus = Corpus(spark, sf_dir)
    return train_toxicity(corpus.documents(), corpus.labels()).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Texts without words never match other texts. Repeated ids are deduplicated, and rows with a
    null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero to three times.

    Copies keep the original id. Documents with no words or a null id are dropped, and a null
    source is treated as its own source.
    """
    return apply_mix(docs, mix_by_source(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and position in a 2,048-token sequence.

    Every copy of a document is packed. A null or empty text yields only the end-of-text token.
    """
    return pack_pieces(tokenized_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus directory ``sf_dir``."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
