"""Merkle trees over paragraphs and sections: root hashes test equality and subtrees locate edits.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line or at a
paragraph whose hash starts with 0. This content-defined chunking splits continuous text about
every 16 paragraphs, at boundaries that are stable under earlier insertions. Each level is hashed
with its own prefix (domain separation), so text cannot collide with a list of hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName
from flagfall.llm.corpus import deduplicate_by_id, sanitize_text
from flagfall.llm.expressions import let

_PARAGRAPH_PATTERN = r"[^\n]*+\n(?:\r?\n)*+|[^\n]++"
_SENTENCE_PATTERN = r"[^.!?]*+[.!?]++ *+|[^.!?]++"
_LENGTH_BITS = 24
_LENGTH_MASK = 2**_LENGTH_BITS - 1


def build_merkle_tree(text: ColumnOrName = "text") -> Column:
    """Build a struct of the ``root`` hash and ``sections``, each with ``hash`` and ``paragraphs``.

    A paragraph has a ``hash``, a length in ``chars`` and a compact fingerprint for each of its
    ``sentences``. Hashes are hex-encoded SHA-256, and two roots are equal only if the texts are.
    Null text is treated as empty and has no sections.
    """

    def fingerprint_sentence(sentence: Column) -> Column:
        length = F.least(F.length(sentence), F.lit(_LENGTH_MASK))
        return F.shiftleft(F.xxhash64(sentence), _LENGTH_BITS).bitwiseOR(length)

    def build_leaf(paragraph: Column) -> Column:
        sentences = F.regexp_extract_all(paragraph, F.lit(_SENTENCE_PATTERN), 0)
        return F.struct(
            _hash_node("paragraph", paragraph).alias("hash"),
            F.length(paragraph).alias("chars"),
            F.transform(sentences, fingerprint_sentence).alias("sentences"),
            (paragraph.endswith("\n\n") | paragraph.endswith("\n\r\n")).alias(
                "before_blank"
            ),
        )

    def build_tree(sections: Column) -> Column:
        root = _hash_node("document", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    leaves = F.transform(
        F.regexp_extract_all(sanitize_text(text), F.lit(_PARAGRAPH_PATTERN), 0),
        build_leaf,
    )
    return let(let(leaves, _build_sections), build_tree)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and Merkle ``tree``, the only columns later comparisons need.

    All rows are kept, including duplicates and rows with a null id. Other columns are not read.
    """
    return docs.select("doc_id", build_merkle_tree().alias("tree"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the weighted Jaccard similarity of two texts from their trees, between 0 and 1.

    Equal roots short-circuit to 1, including for two empty texts. Otherwise the leaves' distinct
    sentences are compared, weighted by length, so a partly edited paragraph is a partial match.
    Differences in sentence order or repetition can only be detected by comparing the roots.
    """

    def get_fingerprints(tree: Column) -> Column:
        return F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])

    def sum_lengths(fingerprints: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            fingerprints, zero, lambda acc, x: acc + x.bitwiseAND(_LENGTH_MASK)
        )

    def weighted_jaccard(pair: Column) -> Column:
        return sum_lengths(F.array_intersect(pair[0], pair[1])) / sum_lengths(
            F.array_union(pair[0], pair[1])
        )

    similarity = let(
        F.array(get_fingerprints(left), get_fingerprints(right)), weighted_jaccard
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two outputs of :func:`fingerprint_documents`.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), zero-based ``section`` and
    ``paragraph`` indices, and ``start`` and exclusive ``end`` code point offsets in the version
    containing the paragraph. Only documents with different roots are expanded, and within them
    only sections with no matching hash in the other version. Moved paragraphs are not reported;
    all paragraphs of a new or deleted document are. Rows with a null id are dropped, and each
    input is deduplicated by id.
    """

    def filter_unmatched(nodes: DataFrame, hash_col: str) -> DataFrame:
        hash_window = Window.partitionBy("doc_id", hash_col)
        is_unmatched = F.min("change").over(hash_window) == F.max("change").over(
            hash_window
        )
        return nodes.withColumn("lone", is_unmatched).where("lone")

    def start_offset(order_col: str, *partition_cols: str) -> Column:
        cumulative_window = Window.partitionBy(
            "doc_id", "change", *partition_cols
        ).orderBy(order_col)
        return F.sum("chars").over(cumulative_window) - F.col("chars")

    removed, added = (
        deduplicate_by_id(trees.select("doc_id", "tree")).withColumn(
            "change", F.lit(change)
        )
        for change, trees in (("removed", before), ("added", after))
    )
    version_cols = ["doc_id", "change"]
    sections = (
        filter_unmatched(removed.unionByName(added).repartition("doc_id"), "tree.root")
        .select(*version_cols, F.posexplode("tree.sections").alias("section", "node"))
        .withColumn(
            "chars",
            F.aggregate("node.paragraphs.chars", F.lit(0), lambda acc, x: acc + x),
        )
        .withColumn("start", start_offset("section"))
    )
    paragraphs = (
        filter_unmatched(sections, "node.hash")
        .select(
            *version_cols,
            "section",
            "start",
            F.posexplode("node.paragraphs").alias("at", "leaf"),
        )
        .withColumn("chars", F.col("leaf.chars"))
        .withColumn("start", F.col("start") + start_offset("at", "section"))
    )
    return filter_unmatched(paragraphs, "leaf.hash").select(
        *version_cols,
        "section",
        F.col("at").alias("paragraph"),
        "start",
        (F.col("start") + F.col("chars")).alias("end"),
    )


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_boundary = (
            leaf["before_blank"]
            | leaf["hash"].startswith("0")
            | (index + 1 == F.size(leaves))
        )
        return F.when(is_boundary, index + 1)

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _hash_node("section", F.array_join(paragraphs["hash"], "")).alias("hash"),
            F.transform(paragraphs, lambda leaf: leaf.dropFields("before_blank")).alias(
                "paragraphs"
            ),
        )

    def split_sections(end_offsets: Column) -> Column:
        def slice_leaves(end: Column, index: Column) -> Column:
            leaf_indices = F.sequence(
                F.coalesce(F.get(end_offsets, index - 1), F.lit(0)), end - 1
            )
            return F.transform(
                leaf_indices, lambda leaf_index: F.get(leaves, leaf_index)
            )

        return F.transform(F.transform(end_offsets, slice_leaves), build_section)

    return let(F.array_compact(F.transform(leaves, get_section_end)), split_sections)


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)
