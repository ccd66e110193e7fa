"""Helpers for folders and small files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from contextlib import closing, suppress
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that other libraries resolve it to the same location as Spark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_note(spark: SparkSession, path: str, metadata: object) -> None:
    """Write a small JSON metadata file atomically, so that readers never see partial content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    scheme = file_system.getUri().getScheme()
    content = json.dumps(metadata).encode()
    if scheme not in ("file", "hdfs"):
        # Object store writes are already atomic: a file becomes visible only once it is complete.
        write_file(spark, path, content)
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    write_file(spark, temp_path.toString(), content)
    if not file_system.rename(temp_path, hadoop_path):
        # On HDFS, renaming over an existing file requires the FileContext API.
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, hadoop_path, rename_options)


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_note`. Return None if it is missing or was only partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream, suppress(
        json.JSONDecodeError
    ):
        return json.loads(stream.readAllBytes())


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
