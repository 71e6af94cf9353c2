"""Write web pages as WARC archives, and read archives in parallel by validating record boundaries.

An archive has no index, and a payload may contain bytes that look like a record or a whole archive.
A task that starts mid-file can therefore only find *candidate* boundaries: each offset at which a
well-formed record begins, paired with the offset of the next record. The actual records are those
reachable from the start of the file. Pointer jumping finds them, first within each byte range and
then across ranges, in a number of iterations logarithmic in the number of ranges per file. Only
offsets are shuffled, never payloads.

Tasks open files through PyArrow, so archives can be on a shared mount, HDFS or an object store.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.warc_format import GZIP_MAGIC, PLAIN_MAGIC, format_record, read_record
from flagfall.operators.joins import lookup_join
from flagfall.sources.files import create_folder
from flagfall.workspace import materialize, choose_num_partitions

UNREADABLE = "unreadable"

_MAGIC_PATTERNS = [re.compile(re.escape(magic)) for magic in (GZIP_MAGIC, PLAIN_MAGIC)]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
)
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 2048
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive has no valid record at an expected record boundary."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    ``response``, and those with smaller ids are ``revisit`` records that refer to it. Null html
    becomes an empty payload, and a null or empty url becomes ``about:blank``. A page without an id
    is always a response. Duplicate rows produce duplicate records, and other columns are ignored.

    Each task writes one temporary file and renames it on completion, so retries leave no
    duplicates. Returns each file's ``path`` and number of ``records``.
    """
    output_dir = create_folder(pages.sparkSession, output_dir)
    warc_date = f"{(captured or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, warc_date, compress) for page in _rows(batches)
        )
        if (first_record := next(records, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        fs, parent_dir = _resolve_filesystem(output_dir)
        temp_path = f"{parent_dir}/.{name}.{uuid4().hex}"
        count = 1
        with fs.open_output_stream(temp_path, None, _BYTES_PER_BATCH) as stream:
            stream.write(first_record)
            for count, record in enumerate(records, 2):
                stream.write(record)
        fs.move(temp_path, f"{parent_dir}/{name}")
        yield pa.record_batch({"path": [f"{output_dir}/{name}"], "records": [count]})

    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("least"),
        )
        .where(F.col("least") < F.col("original.page_id"))
        .drop("least")
    )
    pages_with_original = lookup_join(hashed_pages, originals, ["content"], "left")
    return materialize(
        pages_with_original.mapInArrow(write_partition, "path string, records long")
    )


def read_archives(
    spark: SparkSession, path: str, *, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from a directory of archives, either uncompressed or gzipped per record.

    Returns ``path``, ``offset`` and ``length`` in the file, ``record_type``, the header ``fields``
    keyed by lowercase name, and the ``payload``. Nothing after a corrupt record in a file can be
    trusted, so corruption raises :class:`CorruptArchiveError` or, if ``strict`` is false, produces
    one ``unreadable`` row for the rest of the file. Following Spark's convention, names starting
    with ``.`` or ``_`` are treated as temporary or marker files and skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", F.col("length").alias("size"))
    )
    total_size, max_size = (
        size or 0 for size in files.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = choose_num_partitions(spark, total_size, _BYTES_PER_TASK)

    range_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    candidates = materialize(
        files.where(F.col("size") > 0)
        .withColumn("start", F.explode(range_starts))
        .withColumn("stop", F.col("start") + range_bytes)
        .repartition(num_partitions, "path", "start")
        .mapInArrow(
            _find_candidate_offsets,
            "path string, size long, offset long, successor long, exit long",
        )
    )
    entries = _resolve_entry_offsets(
        files, candidates, longest_chain=max_size // range_bytes + 1
    )
    if strict and (corrupt := entries.where(F.col("exit").isNull()).first()):
        raise CorruptArchiveError(
            f"No record begins at byte {corrupt.offset} of {corrupt.path}"
        )
    splits = entries.repartition(num_partitions, "path", "offset")
    return splits.mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))


def resolve_pages(records: DataFrame) -> DataFrame:
    """Extract pages from :func:`read_archives` output, joining each revisit to its response.

    Returns ``page_id``, ``url``, ``record_type`` and ``refers_to``, the response's page id. All
    other columns, such as ``payload``, are copied from the response, so reduce them to what is
    needed first. They are null for a revisit whose response is missing from ``records``.
    """
    content_columns = [
        name for name in records.columns if name not in ("record_type", "fields")
    ]
    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    response_id = F.when(is_revisit, fields["warc-refers-to"]).otherwise(
        fields["warc-record-id"]
    )
    pages = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            "record_type",
            response_id.alias("response_id"),
            F.struct(*content_columns).alias("content"),
        )
    )
    responses = pages.where(~is_revisit)
    # Materialize because AQE cannot split a skewed key in a join against an aggregate.
    referenced_responses = materialize(
        responses.join(
            pages.where(is_revisit).select("response_id").distinct(), "response_id"
        )
        .select("response_id", F.col("page_id").alias("refers_to"), "content")
        .dropDuplicates(["response_id"])
    )
    revisits = (
        pages.where(is_revisit)
        .drop("content")
        .join(referenced_responses, "response_id", "left")
    )
    resolved = revisits.unionByName(responses, allowMissingColumns=True)
    return resolved.select("page_id", "url", "record_type", "refers_to", "content.*")


def _find_candidate_offsets(
    ranges: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate record offsets in each byte range.

    ``exit`` is the first offset in a candidate's chain that is not a candidate in the same range.
    """
    for split in _rows(ranges):
        with _open(split["path"]) as stream:
            stream.seek(split["start"])
            data = stream.read(split["stop"] - split["start"] + len(PLAIN_MAGIC))
            magic_offsets = sorted(
                split["start"] + m.start()
                for pattern in _MAGIC_PATTERNS
                for m in pattern.finditer(data)
            )
            pointers = [
                (offset, record.successor)
                for offset in magic_offsets
                if offset < split["stop"]
                and (record := read_record(stream, offset, split["size"]))
            ]
        if pointers:
            offsets, successors = np.array(pointers).T
            next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
            last_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
            )
            for _ in range(len(offsets).bit_length()):
                last_idx = last_idx[last_idx]
            file_columns = {
                name: pa.repeat(split[name], len(offsets)) for name in ("path", "size")
            }
            yield pa.record_batch(
                file_columns
                | {
                    "offset": offsets,
                    "successor": successors,
                    "exit": successors[last_idx],
                }
            )


def _resolve_entry_offsets(
    files: DataFrame, candidates: DataFrame, longest_chain: int
) -> DataFrame:
    """Return each range's first offset reachable from the file start, with a null exit if corrupt.

    Uses pointer jumping: each iteration marks the jump targets of reachable offsets as reachable,
    then doubles every jump.
    """
    key_columns = ["path", "size", "offset"]
    entries = (
        candidates.select("path", "size", F.col("exit").alias("offset"))
        .unionByName(files.withColumn("offset", F.lit(0)))
        .where(F.col("offset") < F.col("size"))
        .distinct()
        .join(candidates.drop("successor"), key_columns, "left")
        .withColumns({"jump": F.col("exit"), "reached": F.col("offset") == 0})
    )
    for _ in range(longest_chain.bit_length()):
        entries = materialize(entries)
        reached_targets = entries.where("reached").select(
            "path", "size", "jump", "reached"
        )
        next_jumps = entries.select(*key_columns, "jump").toDF(
            "path", "size", "jump", "onward"
        )
        entries = (
            entries.join(
                reached_targets.toDF(*key_columns, "marked"), key_columns, "left"
            )
            .join(next_jumps, ["path", "size", "jump"], "left")
            .select(
                *key_columns,
                "exit",
                F.col("onward").alias("jump"),
                (F.col("reached") | F.col("marked").isNotNull()).alias("reached"),
            )
        )
    return materialize(entries.where("reached").select(*key_columns, "exit"))


def _read_splits(stretches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in _rows(stretches):
        for row in _iter_records(**split):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BYTES_PER_BATCH or len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(
    path: str, size: int, offset: int, exit: int | None
) -> Iterator[dict]:
    if exit is None:
        yield {
            "path": path,
            "offset": offset,
            "length": size - offset,
            "record_type": UNREADABLE,
        }
        return
    with _open(path) as stream:
        while offset < exit:
            record = read_record(stream, offset, size)
            yield {
                "path": path,
                "offset": offset,
                "length": record.successor - offset,
                "record_type": record.fields.get("warc-type"),
                "fields": record.fields,
                "payload": record.payload(),
            }
            offset = record.successor


def _format_page_record(page: dict, warc_date: str, compress: bool) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{warc_date}/{page_id}/{page["content"]}').urn}>"
        )

    def escape_uri(url: str | None) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        )

    page_id = page["page_id"]
    payload = page["payload"]
    original = page["original"]
    http_headers = _HTTP_RESPONSE_HEADERS + b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_uri(page["url"]),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or page_id in (None, original["page_id"]):
        return format_record(fields, http_headers + payload, compress)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return format_record(fields, http_headers, compress)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _open(path: str) -> io.BufferedReader:
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BYTES_PER_BATCH)
