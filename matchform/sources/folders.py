"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMPRESSION = "zstd"
SMALL_TABLE_BYTES = 128 * 2**20


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that forces static partition overwrite and a ``_SUCCESS`` marker."""
    return df.write.options(
        partitionOverwriteMode="static", compression=COMPRESSION
    ).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance a full table by ``partition_col`` if the total size of its input files is small.

    Each task writes one file per partition value it holds, so small tables are rebalanced to avoid
    tiny output files. Large tables are returned unchanged, because shuffling their full rows
    would use more disk than the table itself.
    """
    files = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    sizes = (file_system.getFileStatus(path).getLen() for file_system, path in files)
    if any(total > SMALL_TABLE_BYTES for total in accumulate(sizes)):
        return df
    return df.hint("rebalance", partition_col)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check for the ``_SUCCESS`` marker that ``writer_with_success_marker`` writes on commit."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as required by a catalog."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small text file, or ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
