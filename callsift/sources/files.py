"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name prefixes of the folders where Hadoop and Spark writers stage uncommitted files.
_STAGING_FOLDERS = ("_temporary", ".spark-staging-")


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, URL-encoded URI, matching Spark's ``_metadata.file_path`` format."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        _to_hadoop_path(spark, fs.makeQualified(hadoop_path).toString())
        .toUri()
        .toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Expand a glob into escaped paths, since Spark readers warn on any glob and fail on one with no matches."""
    return [escape_glob(path) for path in glob(spark, pattern)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


def build_viewfs_options(mount_table: str, links: Mapping[str, str]) -> dict[str, str]:
    """Build reader options that mount each URI ``links[name]`` at ``viewfs://<mount_table>/<name>``.

    Names must be lowercase. The links are scoped to a single read, so they do not accumulate in long-running jobs.
    """
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": target
        for name, target in links.items()
    }
    return mounts and mounts | {
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.enable.inner.cache": "false",
    }


def is_hidden(name: str) -> bool:
    """Return whether Spark readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def list_hidden_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the URI, size and modification time (ms) of committed, non-empty files under a glob that Spark ignores."""
    fs, _ = _get_filesystem_and_path(spark, pattern)

    def walk_files(statuses: Iterable[JavaObject]) -> Iterator[tuple[str, int, int]]:
        for status in statuses:
            path = status.getPath()
            if status.isDirectory() and not path.getName().startswith(_STAGING_FOLDERS):
                yield from walk_files(fs.listStatus(path))
            elif status.isFile() and status.getLen():
                yield to_uri(
                    spark, path.toString()
                ), status.getLen(), status.getModificationTime()

    hidden_files: set[tuple[str, int, int]] = set()
    while fs.globStatus(_to_hadoop_path(spark, f"{pattern}/*")):
        hidden_files.update(
            walk_files(fs.globStatus(_to_hadoop_path(spark, f"{pattern}/[_.]*")))
        )
        pattern += "/*"
    return sorted(hidden_files)


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of ``rows`` in ``to_uri`` format, including empty files that scans skip."""
    spark = rows.sparkSession
    paths = _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(rows._jdf.inputFiles())
    paths_dataset = spark._jsparkSession.createDataset(
        paths, _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        F.regexp_replace("value", "^([^/]+):///", "$1:/").alias("file_path")
    )


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first non-empty, non-hidden file at or under a path or glob, or None if there is none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)

    def walk_data_files(statuses: Iterable[JavaObject]) -> Iterator[str]:
        for status in statuses:
            path = status.getPath()
            if is_hidden(path.getName()):
                continue
            if status.isDirectory():
                yield from walk_data_files(fs.listStatus(path))
            elif status.getLen():
                yield path.toString()

    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"no file or folder matches {pattern}")
    return next(walk_data_files(matches), None)


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a text file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        fs.open(hadoop_path)
        if codec is None
        else codec.createInputStream(fs.open(hadoop_path))
    )
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
    with closing(
        _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")


def _create_new_folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Create a folder, failing if the path exists so that cleanup can never delete pre-existing data."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _create_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new folder that is deleted when the context exits."""
    fs, hadoop_path = _create_new_folder(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
