"""Helpers for Hadoop file system paths, Parquet tables, and scratch space in the cluster's shared folder."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_COMPLETE = "_COMPLETE"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


class MissingInputError(FileNotFoundError):
    """A table or file that a job needs does not exist."""


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists; otherwise raise a `MissingInputError` that names the input."""
    if not exists(spark, path):
        raise MissingInputError(f"The {description} is missing: {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # A long-running stream has thousands of commits, so fetch the listing from the JVM as one string: `{uri,uri}`.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(re.findall(r"/([^/._][^/]*?)(?:,[\w+.-]+:/|\}\Z)", listing))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(
    spark: SparkSession, folder: str, name: str, content: dict[str, Any] | None = None
) -> None:
    """Atomically write a small JSON marker file to record that a unit of work is complete."""
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    _, marker_path = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content or {}).encode())
    finally:
        stream.close()
    if fs.exists(marker_path) or not fs.rename(temp_path, marker_path):
        raise FileExistsError(f"Another run has already completed {folder}/{name}")


def read_marker(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read the content of a marker written by `write_marker`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete. The marker is stored inside it, so overwriting the folder clears it."""
    write_marker(spark, folder, _COMPLETE)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has been marked complete since it was last written."""
    return exists(spark, f"{folder}/{_COMPLETE}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayfare-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique output path in the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/wayfare-output/{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the application or `short_lived_scratch` block exits."""
    folder = f"{get_shared_folder(spark)}/wayfare-scratch/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (scoped_folders := _scoped_scratch_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in a streaming job."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def schema_ddl(frame: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, with all columns nullable."""
    return ", ".join(f"{name} {data_type}" for name, data_type in frame.dtypes)


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema."""
    return tuple(StructType.fromDDL(schema).names)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) WHERE false"
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` skips schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def overwrite_writer(
    frame: DataFrame, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites the whole folder, even if the session uses dynamic partition overwrite."""
    writer = frame.write.mode("overwrite")
    return (
        writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
        if partition_by
        else writer
    )


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table with the DataFrame and return the stored table."""
    overwrite_writer(frame, partition_by).parquet(path)
    return read_table(frame.sparkSession, path, frame.schema)


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder.

    The table survives executor loss, and its readers get column pruning and accurate size statistics.
    """
    return write_table(
        frame, f"{create_scratch_folder(frame.sparkSession)}/rows", partition_by
    )


class IterationState:
    """Loop state, stored as in `materialize`. Only the last two values are retained, to bound storage use."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize the next value and delete the one stored two calls earlier."""
        self._folders.append(create_scratch_folder(frame.sparkSession))
        stored_df = write_table(frame, f"{self._folders[-1]}/rows")
        if len(self._folders) > 2:
            fs, hadoop_path = _get_fs_and_path(frame.sparkSession, self._folders.pop(0))
            fs.delete(hadoop_path, True)
        return stored_df
