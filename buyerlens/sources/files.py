"""File system helpers that use the Hadoop API to support any storage Spark can read."""

import re
from contextlib import closing
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_SCHEME_AND_AUTHORITY = re.compile(r"([\w+.-]+:)?(//[^/]*)?")


@cache
def _get_java_class(jvm, name: str):
    """Look up a Java class by name. Cached because each lookup takes several JVM calls."""
    return getattr(jvm, name)


@cache
def _get_file_system(context: SparkContext, root: str):
    hadoop_path = _get_java_class(context._jvm, _HADOOP_PATH_CLASS)(f"{root}/")
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    root = _SCHEME_AND_AUTHORITY.match(path)[0]
    return _get_file_system(spark.sparkContext, root), _get_java_class(
        spark._jvm, _HADOOP_PATH_CLASS
    )(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is valid from any working directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist.

    Paths are fetched as a single string to avoid a JVM call per entry.
    """
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    paths = _get_java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined_paths = (
        _get_java_class(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
