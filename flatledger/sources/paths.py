"""File and directory helpers for any file system that Spark can read.

The library only deletes directories that it created in the current Spark application. No argument, setting or
stored value can make it delete anything else.
"""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

_own_folders: set[tuple[str, PurePosixPath]] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the `url` of every input file Spark listed for a scan, including the zero-byte files that the scan skips.

    The DataFrame is built inside the JVM, so the paths are never transferred to Python.
    """
    spark = scan_df.sparkSession
    sc = spark.sparkContext
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    urls_rdd = sc._jsc.sc().parallelize(
        urls, sc.defaultParallelism, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(urls_rdd, string_encoder).toDF(), spark
    ).toDF("url")


def register_owned_folder(spark: SparkSession, folder: str) -> None:
    """Register a directory created by this application so that it can be deleted later."""
    _own_folders.add(
        (spark.sparkContext.applicationId, PurePosixPath(qualify_path(spark, folder)))
    )


def remove_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a directory if this application registered it or one of its ancestors. Return whether it was deleted."""
    path = PurePosixPath(qualify_path(spark, folder))
    if _own_folders.isdisjoint(
        (spark.sparkContext.applicationId, candidate)
        for candidate in [path, *path.parents]
    ):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.delete(hadoop_path, True)
