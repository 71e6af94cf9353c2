"""Listings, marker files and staging folders on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from itertools import batched
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FOOTER_THREADS = 32
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class ParquetPart(NamedTuple):
    """A Parquet part file and its schema in the Parquet library's string format."""

    name: str
    schema: str


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Extract paths from a ``FileStatus`` array in bulk, avoiding several JVM calls per path."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Raise if the path already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark skips a file or folder with this name, even when read explicitly."""
    return name.startswith(("_", "."))


def list_names(spark: SparkSession, folder: str, *, hidden: bool = False) -> list[str]:
    """List sorted entry names, excluding hidden ones by default; empty if the folder is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )
    return sorted(name for name in names if hidden or not is_hidden(name))


def escape_glob_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, escaping glob characters in ``name``."""
    return folder + "/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def list_parquet_parts(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, list[ParquetPart]]:
    """List the part files of each named Parquet file or folder, relative to ``folder``.

    Only footers are read, in parallel and without row group metadata.
    """
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    parts: dict[str, list[ParquetPart]] = {name: [] for name in names}
    paths = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, _HADOOP_PATH_CLASS), len(parts)
    )
    for index, name in enumerate(parts):
        paths[index] = hadoop_path.suffix(f"/{name}")
    statuses = fs.listStatus(paths)
    depth = fs.makeQualified(hadoop_path).toString().rstrip("/").count("/") + 1
    part_statuses = spark._jvm.java.util.ArrayList()
    part_entries = []
    for index, path in enumerate(_extract_paths(spark, statuses)):
        relative_path = path.split("/", depth)[-1]
        name, _, file_name = relative_path.partition("/")
        if not is_hidden(file_name):
            part_statuses.add(statuses[index])
            part_entries.append((name, relative_path))

    conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(fs.getConf())
    conf.setInt("parquet.metadata.read.parallelism", _FOOTER_THREADS)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footers = reader.readAllFootersInParallel(conf, part_statuses, True)
    for (name, relative_path), footer in zip(part_entries, footers):
        schema = footer.getParquetMetadata().getFileMetaData().getSchema()
        parts[name].append(ParquetPart(relative_path, schema.toString()))
    return parts


def row_counts(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, int]:
    """Return the row count of each named Parquet file or folder of part files in ``folder``.

    Only footers are read, in batches because row group metadata can make them large.
    """
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(fs.getConf())
    conf.setInt("parquet.metadata.read.parallelism", _FOOTER_THREADS)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    counts = dict.fromkeys(names, 0)
    parts = (
        (name, part)
        for name in counts
        for part in fs.listStatus(hadoop_path.suffix(f"/{name}"))
        if (file_name := part.getPath().getName()) == name or not is_hidden(file_name)
    )
    for batch in batched(parts, _FOOTER_THREADS):
        footers = reader.readAllFootersInParallel(
            conf, [part for _, part in batch], False
        )
        for (name, _), footer in zip(batch, footers):
            row_groups = footer.getParquetMetadata().getBlocks()
            counts[name] += sum(
                row_groups.get(i).getRowCount() for i in range(row_groups.size())
            )
    return counts


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the modification time and size of a file or a folder's part files."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    parts = fs.listStatus(hadoop_path)
    return str(sorted((part.getModificationTime(), part.getLen()) for part in parts))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a folder to a path that does not exist yet."""
    fs, source_path = _resolve_filesystem(spark, source)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        fs, source_path, *_resolve_filesystem(spark, target), False, False, fs.getConf()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small marker file as text."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    commit_file(spark, temp_path, path)


def commit_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written temporary file to ``path``, replacing any existing file."""
    fs, source = _resolve_filesystem(spark, temp_path)
    _, target = _resolve_filesystem(spark, path)
    if fs.isDirectory(target):
        raise IsADirectoryError(path)
    if fs.rename(source, target):
        return
    # HDFS and object stores need an explicit OVERWRITE option to rename onto an existing file.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source, target, options)


class StagingFolder:
    """A uniquely named staging folder. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/stage-{uuid4().hex}"
        self._system, self._location = _resolve_filesystem(spark, self.path)
        self._system.mkdirs(self._location)

    def __enter__(self) -> "StagingFolder":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def move_out(self, name: str, target: str) -> None:
        """Move a staged file or folder to an unused path on the same file system."""
        source_path = self._location.suffix(f"/{name}")
        fs, target_path = _resolve_filesystem(self._spark, target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(target)

    def remove(self) -> None:
        """Delete the staging folder recursively."""
        self._system.delete(self._location, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of a :class:`StagingFolder` that is deleted on exit, even after an error."""
    with StagingFolder(spark, parent) as folder:
        yield folder.path
