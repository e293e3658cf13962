"""File operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
_COPY_BUFFER_BYTES = 1 << 20


def _hadoop_package(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop


def _resolve_fs_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_package(spark).fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI that Spark resolves ``path`` to."""
    return _resolve_fs_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a directory, excluding marker and hidden files.

    A missing directory yields an empty list.
    """
    fs, hadoop_path = _resolve_fs_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark job."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_first_lines(spark: SparkSession, path: str, count: int) -> list[str]:
    """Read up to ``count`` lines from the start of a text file."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    io = spark.sparkContext._jvm.java.io
    with closing(
        io.BufferedReader(io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return list(islice(iter(reader.readLine, None), count))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, target_path = _resolve_fs_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_fs_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def validate_outputs_exclude_input(
    spark: SparkSession, source: str, *outputs: str
) -> None:
    """Raise ``ValueError`` if any output path equals or contains the job's input path."""

    def as_prefix(path: str) -> str:
        return _resolve_fs_path(spark, path)[1].toString().rstrip("/") + "/"

    for output in outputs:
        if as_prefix(source).startswith(as_prefix(output)):
            raise ValueError(f"replacing {output} would destroy the input {source}")


def resolve_save_mode(spark: SparkSession, folder: str, *partition_columns: str) -> str:
    """Return the save mode for a rerun, after checking that the directory is safe to overwrite.

    Raises:
        FileExistsError: if the directory contains anything other than Spark part files and
            partition directories, which suggests a mistyped path.
    """
    prefixes = ("part-", *(f"{column}=" for column in partition_columns))
    if unexpected := [
        name
        for name in list_visible_names(spark, folder)
        if not name.startswith(prefixes)
    ]:
        raise FileExistsError(
            f"{folder} is not the output of an earlier run: it has {unexpected[0]}"
        )
    return "overwrite"


def replace_table(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet, overwriting the output of a previous run."""
    rows.write.parquet(folder, mode=resolve_save_mode(rows.sparkSession, folder))


class ManagedDirectories:
    """Tracks the directories created by this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Note that this run is about to write ``path``. One that already exists stays foreign."""
        if not exists(self._spark, path):
            self._paths.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete ``path`` if this run created it."""
        if path in self._paths:
            fs, hadoop_path = _resolve_fs_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def discard_all(self) -> None:
        """Delete every directory that this run created."""
        for path in list(self._paths):
            self.discard(path)


@contextmanager
def workspace(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a hidden staging directory path next to ``beside`` and delete it on exit."""
    parent = _resolve_fs_path(spark, beside)[1].getParent().toString()
    managed_dirs = ManagedDirectories(spark)
    path = managed_dirs.claim(f"{parent}/.pending-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        managed_dirs.discard(path)


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder`` only if the block succeeds.

    Fails if ``folder`` already exists. A failed or interrupted run leaves nothing at that path, so
    partial output cannot be mistaken for complete output and does not block a retry.
    """
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    with workspace(spark, folder) as staging_dir:
        yield f"{staging_dir}/output"
        rename(spark, f"{staging_dir}/output", folder)


@contextmanager
def joined_file(spark: SparkSession, path: str, header: str = "") -> Iterator[str]:
    """Yield a directory for text part files, then concatenate them in task order into ``path``.

    Tasks sort and format the parts in parallel. Only the concatenation is serial: a metadata
    operation on HDFS, and a buffered byte copy elsewhere. Any existing file is overwritten, and
    readers never see a partially written one.
    """
    with workspace(spark, path) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        yield parts_dir
        names = sorted(
            list_visible_names(spark, parts_dir), key=lambda name: (len(name), name)
        )
        write_text(spark, f"{parts_dir}/header", header)
        _concatenate_files(
            spark,
            [f"{parts_dir}/{name}" for name in ("header", *names)],
            f"{parts_dir}/whole",
        )
        _rename_with_overwrite(spark, f"{parts_dir}/whole", path)


def _concatenate_files(
    spark: SparkSession, sources: Sequence[str], target: str
) -> None:
    hadoop, (fs, target_path) = _hadoop_package(spark), _resolve_fs_path(spark, target)
    parts = [
        part for part in map(hadoop.fs.Path, sources) if fs.getFileStatus(part).getLen()
    ]
    if parts and fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        write_text(spark, target)
        fs.concat(target_path, _to_java_array(spark, hadoop.fs.Path, parts))
        return
    with closing(fs.create(target_path)) as output:
        for part in parts:
            with closing(fs.open(part)) as stream:
                hadoop.io.IOUtils.copyBytes(stream, output, _COPY_BUFFER_BYTES)


def _rename_with_overwrite(spark: SparkSession, source: str, target: str) -> None:
    fs_package, (fs, target_path) = _hadoop_package(spark).fs, _resolve_fs_path(
        spark, target
    )
    rename_option = getattr(fs_package, "Options$Rename")
    fs_package.FileContext.getFileContext(target_path.toUri(), fs.getConf()).rename(
        _resolve_fs_path(spark, source)[1],
        target_path,
        _to_java_array(spark, rename_option, [rename_option.OVERWRITE]),
    )


def _to_java_array(
    spark: SparkSession, java_class, items: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(java_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
