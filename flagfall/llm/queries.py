"""Queries that run each corpus operator on its full table in the corpus directory ``sf_dir``."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.corpus import Corpus, sanitize_text
from flagfall.llm.jaccard_join import JaccardJoin
from flagfall.llm.learning import get_binary_labels, held_out
from flagfall.llm.mixing import Supply, compute_capped_targets, mix_sources, word_count
from flagfall.llm.packing import tokenize_and_split, pack_pieces
from flagfall.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from flagfall.llm.pivot_search import PivotIndex, quantize
from flagfall.llm.quality import QualityModel, extract_features
from flagfall.llm.token_counts import count_tokens
from flagfall.llm.tokenizing import Tokenizer, tokenizer_path
from flagfall.llm.toxicity import THRESHOLD, ToxicityModel
from flagfall.llm.warc import read_archives, resolve_pages, write_archives
from flagfall.workspace import new_temp_path


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 25% held-out labels."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents()
    scored = train_toxicity(docs, corpus.labels()).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", _prediction_column(THRESHOLD)
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return their record type, payload size and digest."""
    archive_dir = new_temp_path(spark, "archives")
    write_archives(Corpus(spark, sf_dir).pages(), archive_dir)
    records = read_archives(spark, archive_dir).select(
        "record_type",
        "fields",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    digest = _hex_to_base32(F.col("sha1")).alias("payload_digest")
    pages = resolve_pages(records)
    return pages.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def nearest_vectors(
    spark: SparkSession, sf_dir: str, k: int = 20, id_stride: int = 20
) -> DataFrame:
    """Return the top ``k`` inner products of vectors whose id is a multiple of ``id_stride``."""
    index = PivotIndex.build(quantize(Corpus(spark, sf_dir).embeddings()))
    return index.search(index.vectors().where(F.col("vec_id") % id_stride == 0), k)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenized_pieces(Corpus(spark, sf_dir).documents())
    return pack_pieces(pieces.drop("ids"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(Corpus(spark, sf_dir).documents()).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    sf_dir: str,
    vocabulary: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a ``limit``-token context."""
    tokenizer = Tokenizer.load(spark, tokenizer_path(vocabulary))
    return count_tokens(Corpus(spark, sf_dir).documents(), tokenizer).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin.of(Corpus(spark, sf_dir).documents()).components()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the 25% held-out labels."""
    corpus = Corpus(spark, sf_dir)
    features = extract_features(corpus.documents())
    labels = get_binary_labels(corpus.labels().where(~held_out()), "quality")
    scored = QualityModel.co_train(features, labels).score(features)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        _prediction_column(0.5),
        "content_score",
        "metadata_score",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    return mix_by_source(Corpus(spark, sf_dir).documents())


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on the ``toxic`` labels, excluding the 25% held-out split."""
    return ToxicityModel.train(
        docs, get_binary_labels(labels.where(~held_out()), "toxic")
    )


def tokenized_pieces(
    docs: DataFrame, vocabulary: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Return the pieces to pack, each with its token ``ids`` and their checksum ``ids_crc32``."""
    tokenizer = Tokenizer.load(docs.sparkSession, tokenizer_path(vocabulary))
    return tokenize_and_split(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))


def mix_by_source(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Build a mix with the input's total word count, cycling ``weights`` over the sources in order.

    Returns each document's ``size``, its source's ``source_size`` and ``target``, the number of
    words ``taken`` and the equivalent number of ``copies``.
    """
    supply = Supply.of(docs, F.array("source"), word_count())
    sizes = supply.source_sizes()
    targets = compute_capped_targets(
        sizes, dict(zip(sizes, cycle(weights))), sum(sizes.values())
    )
    sources = docs.sparkSession.createDataFrame(
        [([source], size, targets[source]) for source, size in sizes.items()],
        "sources array<string>, source_size long, target double",
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix = mix_sources(supply, targets).join(F.broadcast(sources), "sources")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert every ten hex digits to eight base-32 digits, then map to the RFC 4648 alphabet."""
    parts = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    ]
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    rfc_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), conv_alphabet, rfc_alphabet)
