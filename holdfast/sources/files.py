"""File utilities built on the Hadoop FileSystem API, so they work with any cluster storage."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether Spark committed a write; an interrupted one leaves no ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_max_file_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or of the largest file in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    content = json.dumps(document, indent=2).encode()
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document. Return None if it is missing or invalid, e.g. after a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
